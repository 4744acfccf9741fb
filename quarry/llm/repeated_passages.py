"""Removal of byte strings that an earlier document also holds, by suffix arrays over shared stretches.

Any two equal strings of ``length`` bytes contain the same anchor: the piece of ANCHOR bytes with the
smallest hash. So only strings whose anchor occurs twice can be repeats:

1. each shard of documents lists its anchors; the sorted lists are merged by binary search to find the
   anchors that occur more than once;
2. the stretches of text around these that hold their strings go to one task for each range of anchors, which sorts their suffixes and
   takes from neighbours' common prefixes which strings are equal, and the first document of each;
   where too many different stretches surround one anchor, their strings are dealt one by one instead;
3. the repeated bytes go back to the shard of their document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, running_hash, stretch_hash, text_blocks
from quarry.session import ship_package
from quarry.sources.tables import read_table

ANCHOR = 16
LAST = np.iinfo(np.int64).max
BYTES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)  # the least numbers of one byte, two bytes and so on
LOTS = 64  # parts of a range of anchors whose suffixes are sorted one after another, to hold fewer at once


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts as they do; zeros follow the text."""
    out = np.zeros(len(text) + 8, np.uint64)
    out[: len(text)] = text
    for step in (1, 2, 4):
        out[:-step] = out[:-step] << np.uint64(8 * step) | out[step:]
        out[-step:] <<= np.uint64(8 * step)
    return out[: len(text)]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, place, hash) of every anchor: the piece with the smallest hash, the leftmost if several
    have it, in some string of ``length`` bytes within one text. ``start`` and ``end`` bound the strings whose
    anchor it is. These follow one another, and equal strings have their anchors at the same places."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, np.zeros(0, np.uint64)
    starts = np.arange(len(data) - ANCHOR + 1)
    halves = eights(data)
    pieces = mix(mix(halves[: len(starts)]) + halves[ANCHOR // 2:][: len(starts)])
    low = np.uint64(0xFFFFFFFF)
    least = sliding(pieces & ~low | starts.astype(np.uint64), length - ANCHOR + 1, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    inside = np.flatnonzero(starts[: len(least)] + length <= ends)
    if not len(inside):
        return none, none, none, np.zeros(0, np.uint64)
    chosen = (least[inside] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    place = chosen[new]
    return inside[new], inside[np.append(new[1:], len(inside)) - 1] + length, place, pieces[place]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``depth`` bytes at least.

    Larsson and Sadakane's refinement: suffixes sorted by their first h bytes are sorted by 2h with the
    ranks of the suffixes h further on, and only groups of equal ones are sorted again.
    """
    key = eights(text)
    array = np.argsort(key)
    rank = np.empty(len(text) + 1, np.int64)
    rank[-1] = -1

    def number(some: np.ndarray, first: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Give suffixes that are alike the place of their first; return the places of those."""
        heads = np.maximum.accumulate(np.where(new, first, 0))
        rank[some] = heads
        alone = new & np.append(new[1:], True)
        return np.flatnonzero(~alone)

    places = np.arange(len(text))
    sorted_key = key[array]
    new = np.ones(len(text), bool)
    new[1:] = sorted_key[1:] != sorted_key[:-1]
    open_ = places[number(array, places, new)]
    have = 8
    while have < depth and len(open_):
        some = array[open_]
        pair = rank[some] * (len(text) + 1) + rank[np.minimum(some + have, len(text))] + 1
        order = np.argsort(pair)
        some, pair = some[order], pair[order]
        array[open_] = some
        new = np.ones(len(some), bool)
        new[1:] = pair[1:] != pair[:-1]
        open_ = open_[number(some, open_, new)]
        have *= 2
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``array``, up to ``limit``."""
    eight = eights(np.concatenate([text, np.zeros(limit + 8, text.dtype)]))
    out = np.zeros(len(array), np.int64)
    going = np.arange(1, len(array))
    for n in range(0, limit, 8):
        differ = eight[array[going] + n] ^ eight[array[going - 1] + n]
        out[going] = np.minimum(n + 8 - np.searchsorted(BYTES, differ, side="right"), limit)
        going = going[differ == 0]
        if not len(going):
            break
    return out


def repeated_strings(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of the stretch, start) of each string of ``length`` bytes in stretches of text, one after
    another in ``data``, that also starts in a stretch of a smaller document."""
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    array = suffix_array(data, length)
    array = array[array + length <= ends[owner[array]]]
    if not len(array):
        return array, array
    group = np.cumsum(common_prefixes(data, array, length) < length)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.minimum.reduceat(docs[owner[array]], starts)
    again = array[docs[owner[array]] > np.repeat(first, np.diff(np.append(starts, len(array))))]
    return owner[again], again - (ends - sizes)[owner[again]]


def first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that are equal in all keys but the last: those with the smallest last key, and the others."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[:-1]], axis=0)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    late = keys[-1][order] > keys[-1][head]
    return order[~late], order[late]


def stretches(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of ``data``, one after another."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def alike(values: np.ndarray) -> list[np.ndarray]:
    """The places of each different value, by ascending value."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(order) else []


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then all second ones and so on: small numbers shuffle as runs of zeros."""
    return np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()


def values_of(planes_: pa.Buffer, kind) -> np.ndarray:
    wide = np.frombuffer(planes_, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(wide.T).view(kind).ravel()


def pack(values: list[np.ndarray]) -> list[bytes]:
    return [planes(v) for v in values]


def packed(kinds: dict[str, str]) -> pa.Schema:
    return pa.schema([(k, pa.int64() if v == "long" else pa.binary()) for k, v in kinds.items()])


def unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(values_of(x.as_buffer(), kind) for x in table.column(name))])


SHARED = {"shard": "long", "hashes": "binary", "crowded": "binary"}
AROUND = {"range": "long", "row": "binary", "doc": "binary", "start": "binary", "lot": "binary", "size": "binary", "text": "binary", "gone": "binary"}
GONE = {"shard": "long", "gone": "binary"}
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def ddl(kinds: dict[str, str]) -> str:
    return ", ".join(f"`{k}` {v}" for k, v in kinds.items())


def remove_repeated(docs: DataFrame, length: int = 50, shard_bytes: int = 1 << 23) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of each document once every byte is removed that
    a string of ``length`` bytes covers which also starts in a document with a smaller doc_id.

    Strings are judged on the texts as given, don't cross documents, and may overlap. Null texts are
    empty. Rows with the same doc_id don't count as earlier than each other; rows without one come last.
    Other columns are ignored. Work is dealt to about one task for each ``shard_bytes`` bytes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(1 + total // shard_bytes)
    row = F.xxhash64("doc_id", text)
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), row.alias("row"),
                         F.pmod(row, F.lit(shards)).alias("shard")).repartition(shards, "shard"))
    ranges = np.uint64(shards)

    def numbered(table: pa.Table) -> np.ndarray:
        """A small number for each row of a shard, from which the shard follows; equal rows share one."""
        rank = np.unique(table.column("row").to_numpy(), return_inverse=True)[1]
        return rank * shards + table.column("shard")[0].as_py()

    def blocks(table: pa.Table):
        for first, last, data, offsets in text_blocks(table.column("text"), 1 << 20):
            yield first, last, data, offsets, *anchors(data, offsets, length)

    def listed(table: pa.Table) -> pa.Table:
        """The anchors of a shard; for those that occur again in it, how many different stretches surround them."""
        found = [np.zeros((2, 0), np.uint64)]
        for _, _, data, _, start, end, _, hashes in blocks(table):
            found.append(np.stack([hashes, stretch_hash(running_hash(data), start, end)]))
        every, content = np.concatenate(found, axis=1)
        hashes, which, n = np.unique(every, return_inverse=True, return_counts=True)
        again = np.flatnonzero(n[which] > 1)
        again = again[np.lexsort([content[again], which[again]])]
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(which[again]) != 0) | (content[again][1:] != content[again][:-1])
        kinds = np.bincount(which[again[new]], minlength=len(hashes)).astype(np.int32)
        at = (hashes % ranges).astype(np.int64)
        shard = table.column("shard")[0].as_py()
        out = [(int(at[some[0]]), shard, *pack([hashes[some], kinds[some]])) for some in alike(at)]
        return pa.table({k: pa.array([x[i] for x in out], t) for i, (k, t) in enumerate(
            {"range": pa.int64(), "shard": pa.int64(), "hashes": pa.binary(), "kinds": pa.binary()}.items())})

    def shared(table: pa.Table) -> pa.Table:
        lists = [values_of(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        kinds = [values_of(x.as_buffer(), np.int32) for x in table.column("kinds")]
        merged, n = np.unique(np.concatenate(lists), return_counts=True)
        stretches_ = np.zeros(len(merged), np.int64)  # beyond one from each shard
        for hashes, more in zip(lists, kinds):
            at = np.searchsorted(merged, hashes)
            n[at] += more > 0
            stretches_[at] += np.maximum(more - 1, 0)
        crowded = stretches_ * length > shard_bytes // 8
        kept = [at[n[at] > 1] for at in (np.searchsorted(merged, x) for x in lists)]
        return pa.table([table.column("shard"), *(pa.array(pack([x[at] for at in kept]), pa.binary()) for x in (merged, crowded))],
                        schema=packed(SHARED))

    def around(table: pa.Table, flags: pa.Table) -> pa.Table:
        """The surroundings of shared anchors, one of each kind in the shard; those of later documents
        that equal another's are repeats already."""
        wanted, crowded = (unpack(flags, k, t) if flags.num_rows else np.zeros(0, t) for k, t in (("hashes", np.uint64), ("crowded", bool)))
        order = np.argsort(wanted)
        wanted, crowded = wanted[order], crowded[order]
        parts, held, texts_, late_ = [], [], [], []

        def deal():
            """One row for each range, from the blocks held so far."""
            raw, size = np.concatenate(texts_), np.concatenate([x[-1] for x in held])
            target, *fields = (np.concatenate(x) for x in zip(*held))
            before = np.cumsum(size) - size
            for some in alike(target):
                parts.append((int(target[some[0]]), *pack([x[some] for x in fields]), planes(stretches(raw, before[some], size[some])), b""))
            held.clear()
            texts_.clear()

        if table.num_rows and len(wanted):
            ids = table.column("doc_id").combine_chunks().fill_null(LAST).to_numpy()
            rows = numbered(table)
            for first, _, data, offsets, start, end, place, hashes in blocks(table):
                spot = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                known = wanted[spot] == hashes
                start, end, place, hashes, single = start[known], end[known], place[known], hashes[known], crowded[spot[known]]
                strings = np.where(single, end - start - length + 1, 1)
                step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
                start, end, place, hashes, single = (np.repeat(x, strings) for x in (start, end, place, hashes, single))
                start = start + step
                end = np.where(single, start + length, end)
                own = np.searchsorted(offsets, place, side="right") - 1
                content = stretch_hash(running_hash(data), start, end)
                hashes = np.where(single, content, hashes)  # equal strings still meet, the others part
                pick, late = first_of_each(hashes, content, place - start, ids[first + own])
                size = end - start
                at = start - offsets[own]
                late_.append(np.stack([rows[first + own[late]], at[late], at[late] + size[late]], axis=1).astype(np.int64))
                target = (hashes[pick] % ranges).astype(np.int64)
                lot = (hashes[pick] // ranges % np.uint64(LOTS)).astype(np.uint8)
                held.append((target, rows[first + own[pick]], ids[first + own[pick]], at[pick], lot, size[pick]))
                texts_.append(stretches(data, start[pick], size[pick]))
                if sum(map(len, texts_)) >= 4 * shard_bytes:
                    deal()
            if held:
                deal()
            if sum(map(len, late_)):
                parts.append((int(rows[0] % shards), b"", b"", b"", b"", b"", b"", planes(np.concatenate(late_))))
        return pa.table([pa.array([p[i] for p in parts], f.type) for i, f in enumerate(packed(AROUND))], schema=packed(AROUND))

    def judge(table: pa.Table) -> pa.Table:
        row, doc, start, size = (unpack(table, k, np.int64) for k in ("row", "doc", "start", "size"))
        data, gone = unpack(table, "text", np.uint8), [unpack(table, "gone", np.int64).reshape(-1, 3)]
        before, lots = np.cumsum(size) - size, unpack(table, "lot", np.uint8)
        for lot in np.unique(lots):
            some = np.flatnonzero(lots == lot)
            raw = stretches(data, before[some], size[some])
            ends = np.cumsum(size[some])
            content = stretch_hash(running_hash(raw), ends - size[some], ends)
            pick, late = first_of_each(content, size[some], doc[some])
            late = some[late]
            gone.append(np.stack([row[late], start[late], start[late] + size[late]], axis=1))
            pick = some[pick]
            owner, at = repeated_strings(stretches(data, before[pick], size[pick]), size[pick], doc[pick], length)
            order = np.lexsort([at, owner])
            owner, at = owner[order], at[order]
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
            last = np.append(new[1:], len(at))[: len(new)] - 1
            who = pick[owner[new]]
            gone.append(np.stack([row[who], start[who] + at[new], start[who] + at[last] + length], axis=1))
        found = np.concatenate(gone).astype(np.int64)
        home = found[:, 0] % shards
        homes = alike(home)
        return pa.table([pa.array([home[some[0]] for some in homes], pa.int64()), pa.array(pack([found[some] for some in homes]), pa.binary())],
                        schema=packed(GONE))

    def cut(table: pa.Table, removals: pa.Table) -> pa.Table:
        gone = unpack(removals, "gone", np.int64).reshape(-1, 3) if removals.num_rows else np.zeros((0, 3), np.int64)
        gone = gone[np.argsort(gone[:, 0], kind="stable")]
        rows = numbered(table) if table.num_rows else np.zeros(0, np.int64)
        low, high = (np.searchsorted(gone[:, 0], rows, side=s) for s in ("left", "right"))
        out = []
        for first, last, data, offsets in text_blocks(table.column("text")):
            for i in range(first, last):
                own = data[offsets[i - first]: offsets[i - first + 1]]
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, gone[low[i]: high[i], 1], 1)
                np.add.at(change, gone[low[i]: high[i], 2], -1)
                removed = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
                out.append((len(own), int(removed.sum()), spans, hashlib.sha256(own[~removed].tobytes()).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array([x[i] for x in out], t) for i, t in enumerate(kinds)]
        return pa.table([table.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    by_shard = texts.groupBy("shard")
    lists = by_shard.applyInArrow(listed, "range long, shard long, hashes binary, kinds binary")
    flags = lists.groupBy("range").applyInArrow(shared, ddl(SHARED))
    surroundings = by_shard.cogroup(flags.groupBy("shard")).applyInArrow(around, ddl(AROUND))
    removals = surroundings.groupBy("range").applyInArrow(judge, ddl(GONE))
    return by_shard.cogroup(removals.groupBy("shard")).applyInArrow(cut, f"doc_id long, {RESULT}")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents hold."""
    return remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
