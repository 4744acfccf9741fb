"""Documents whose word shingles are alike, found with a MinHash LSH forest and verified exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, running_hash, shingles, stretch_hash, text_blocks, words
from quarry.session import fresh_dir, ship_package
from quarry.sources.tables import read_table

Sets = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, sizes, and the members of one set after another
COUNTED = [("first", "long", pa.int64()), ("content", "long", pa.int64()), ("n_links", "long", pa.int64()), ("group", "long", pa.int64()),
           ("block", "int", pa.int32()), ("blocks", "int", pa.int32()), ("sets", "binary", pa.binary())]


def prefix_length(trees: int, deepest: int, similarity: float, recall: float) -> int:
    """How many levels two signatures must share in a tree to meet there.

    Starts with the whole path and shortens it until two texts of just ``similarity`` meet in at
    least one of the trees with probability ``recall``; likelier pairs meet more often.
    """
    depth = deepest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct runs of ``size`` words of each text, by row; a shorter text is one run."""
    rows, _, _, hashes = words(data, offsets)
    of, grams = shingles(rows, hashes, size)
    first, last = np.searchsorted(rows, np.arange(len(offsets) - 1)), np.searchsorted(rows, np.arange(1, len(offsets)))
    short = np.flatnonzero((last > first) & (last - first < size))
    of = np.concatenate([of, short])
    grams = np.concatenate([grams, stretch_hash(running_hash(hashes), first[short], last[short])])
    order = np.lexsort([grams, of])
    of, grams = of[order], grams[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (grams[1:] != grams[:-1])
    return of[new], grams[new]


def signatures(docs: DataFrame, size: int, trees: int, depth: int) -> DataFrame:
    """(doc_id, content, n, paths): a digest and the size of the shingle set, and the start of its path in each tree."""
    factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                rows, grams = shingle_sets(data, offsets, size)
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                filled = rows[starts]
                if not len(filled):
                    continue
                lowest = np.stack([np.minimum.reduceat(grams * f, starts) for f in factors], axis=1)
                paths = np.stack([stretch_hash_rows(lowest[:, t * depth: (t + 1) * depth]) for t in range(trees)], axis=1)
                content = [np.add.reduceat(x, starts) for x in (grams, mix(grams ^ np.uint64(1)))]
                ids = batch.column("doc_id").slice(first, last - first).take(pa.array(filled))
                ends = pa.array(np.arange(0, paths.size + 1, trees), pa.int32())
                count = np.diff(np.append(starts, len(rows)))
                yield pa.record_batch([ids, *(pa.array(c.view(np.int64)) for c in content), pa.array(count, pa.int64()),
                                       pa.ListArray.from_arrays(ends, pa.array(paths.ravel().view(np.int64)))],
                                      names=["doc_id", "content", "content2", "n", "paths"])

    return docs.mapInArrow(sign, "doc_id long, content long, content2 long, n long, paths array<long>")


def stretch_hash_rows(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values), np.uint64)
    for column in values.T:
        out = mix(out ^ column) + np.uint64(1)
    return out


def similarities(size: int):
    """A mapInArrow function that replaces the texts ``text`` and ``text2`` by their Jaccard similarity."""

    def measure(batches):
        for batch in batches:
            known: dict[bytes, np.ndarray] = {}  # a text often stands in many pairs of a batch

            def grams(column: str, i: int) -> np.ndarray:
                (_, _, data, ends), = text_blocks(batch.column(column).slice(i, 1))
                key = data.tobytes()
                if key not in known:
                    known[key] = shingle_sets(data, ends, size)[1]
                return known[key]

            out = []
            for i in range(batch.num_rows):
                left, right = grams("text", i), grams("text2", i)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                out.append(shared / max(1, len(left) + len(right) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())], names=["a", "b", "jaccard"])

    return measure


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later joins know its size."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that each id of ``links`` (a, b) is connected to.

    Each round takes the smallest group among an id's neighbours, then that group's own group, so
    chains shorten by half; it ends when a round changes nothing.
    """
    both = settle(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = settle(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("group")), "groups")
    while True:
        near = (both.join(groups, both["b"] == groups["id"]).groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near")))
        lower = groups.join(near, "id").select("id", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        jump = groups.select(F.col("id").alias("via"), F.col("group").alias("next"))
        new = settle(lower.join(jump, "via").select("id", "old", F.least("via", "next").alias("group")), "groups")
        groups = new.select("id", "group")
        if new.where("old != group").isEmpty():
            return groups


def alike(texts: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """The distinct pairs (a, b), a < b, whose texts have at least the wanted similarity."""
    pairs = settle(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    wanted = settle(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    involved = settle(texts.join(wanted, "doc_id"), "texts")
    compared = (pairs.join(involved.withColumnsRenamed({"doc_id": "a"}), "a")
                .join(involved.withColumnsRenamed({"doc_id": "b", "text": "text2"}), "b").select("a", "b", "text", "text2"))
    return settle(compared.mapInArrow(similarities(size), "a long, b long, jaccard double")
                  .where(F.col("jaccard") >= similarity).select("a", "b").distinct(), "links")


def unsettled(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, group) of the texts that share a path prefix with texts of another group they were not compared with.

    Every text was compared with the smallest and the largest id under its prefix, which is every pair
    of up to three texts.
    """
    group = F.coalesce("group", "first")
    placed = met.where("texts > 3").join(groups.withColumnRenamed("id", "first"), "first", "left").withColumn("group", group)
    heads = groups.select(F.col("id").alias("low"), F.col("group").alias("main"))
    placed = settle(placed.join(heads, "low", "left").withColumn("main", F.coalesce("main", "low"))
                    .select("tree", "path", "first", "group", "main"), "placed")
    mixed = placed.where("group != main").select("tree", "path").distinct()
    return placed.join(mixed, ["tree", "path"], "left_semi").select(F.col("first").alias("doc_id"), "group").distinct()


def set_members(size: int):
    """A mapInArrow function from texts to the members of their shingle sets."""

    def split(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                rows, grams = shingle_sets(data, offsets, size)
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                if not len(starts):
                    continue
                count = np.diff(np.append(starts, len(rows)))
                content = np.repeat(np.add.reduceat(grams, starts), count)
                given = [batch.column(c).slice(first, last - first).take(pa.array(rows)) for c in ("doc_id", "group")]
                yield pa.record_batch([*given, pa.array(content.view(np.int64)), pa.array(np.repeat(count, count), pa.int64()),
                                       pa.array(grams.view(np.int64))], names=["doc_id", "group", "content", "n", "gram"])

    return split


def apart(texts: DataFrame, open_texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Pairs (a, b) of ``open_texts`` in different groups, among them all that have the similarity.

    Each set is put in order from its rarest shingle to its most frequent. Two similar sets share a
    shingle so early that enough of both is left behind it to reach the similarity. What is peculiar to
    each of many variants of one text comes first, so variants that differ too much never meet.
    """
    members = settle(texts.join(open_texts, "doc_id").select("doc_id", "group", "text").mapInArrow(
        set_members(size), "doc_id long, group long, content long, n long, gram long"), "members")
    shared = members.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ordered = (members.join(shared, "gram").groupBy("doc_id", "group", "content", "n")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
               .withColumn("alone", F.col("n") - F.size("grams")))

    def at_least(x):  # the whole number from which x is reached, whatever the rounding of x
        return F.ceil(x - 1e-6)

    last = F.col("n") - at_least(F.col("n") * similarity)
    early = F.slice("grams", F.lit(1), F.greatest(F.lit(0), last + 1 - F.col("alone")).cast("int"))
    left = F.col("n") - F.col("alone") - F.col("place")
    early = settle(ordered.select("doc_id", "group", "n", "alone", F.posexplode(early).alias("place", "member"))
                   .select("doc_id", "group", "n", F.col("member.gram").alias("gram"), left.alias("left")), "early")
    both = 2 * similarity / (1 + similarity)
    shorter = early.where(F.col("left") >= at_least(F.col("n") * both)).select(
        "gram", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "group", "n", "left")))
    enough = F.least("left", "left_b") >= at_least((F.col("n") + F.col("n_b")) * both / 2)
    other = (F.col("group") != F.col("group_b")) & (F.col("n_b") <= F.col("n"))
    return (early.join(shorter, (early["gram"] == shorter["gram"]) & other & enough)
            .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")))


def shared_members(rows: np.ndarray, grams: np.ndarray, rows2: np.ndarray, grams2: np.ndarray, n: int, n2: int) -> np.ndarray:
    """How many members each of ``n`` sets shares with each of ``n2`` others; both come as (set, member) rows.

    Members that many sets hold are counted by matrix products, the others pair by pair.
    """
    both = np.intersect1d(grams, grams2)
    out = np.zeros((n, n2), np.float32)
    if not len(both):
        return out

    def columns(rows, grams):
        at = np.minimum(np.searchsorted(both, grams), len(both) - 1)
        held = np.flatnonzero(both[at] == grams)
        held = held[np.argsort(at[held], kind="stable")]
        return rows[held], at[held]

    (rows, at), (rows2, at2) = columns(rows, grams), columns(rows2, grams2)
    count, count2 = np.bincount(at), np.bincount(at2)
    many = count * count2 * 64 > n * n2
    place = np.cumsum(many) - 1
    some, some2 = many[at], many[at2]
    for first in range(0, int(many.sum()), 2048):
        sides = []
        for r, c, size in ((rows[some], place[at[some]], n), (rows2[some2], place[at2[some2]], n2)):
            low, high = np.searchsorted(c, [first, first + 2048])
            side = np.zeros((size, 2048), np.float32)
            side[r[low:high], c[low:high] - first] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    rows, at = rows[~some], at[~some]
    begin, pairs = np.cumsum(count2) - count2, count2[at]
    done = np.cumsum(pairs)
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(done >> 22)) + 1):
        size = pairs[part]
        other = np.repeat(begin[at[part]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cells, times = np.unique(np.repeat(rows[part], size) * n2 + rows2[other], return_counts=True)
        out.ravel()[cells] += times
    return out


def partners(left: Sets, right: Sets, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """In how many sets of ``right`` each of ``left`` has a partner of the similarity, and the reverse.

    Sets with the same id are no partners. Ids may only recur if ``left`` is ``right``.
    """
    (ids, sizes, grams), (ids2, sizes2, grams2) = left, right
    ends, rows2 = np.cumsum(sizes), np.repeat(np.arange(len(ids2)), sizes2)
    least = np.ceil(np.arange(sizes.max() + sizes2.max() + 1) * similarity / (1 + similarity) - 1e-6).astype(np.float32)
    found, found2 = np.zeros(len(ids), np.int64), np.zeros(len(ids2), np.int64)
    for a in range(0, len(ids), 1024):
        b = min(len(ids), a + 1024)
        own = grams[ends[a] - sizes[a]: ends[b - 1]]
        shared = shared_members(np.repeat(np.arange(b - a), sizes[a:b]), own, rows2, grams2, b - a, len(ids2))
        alike = shared >= least[sizes[a:b, None] + sizes2]
        if left is right:
            alike &= ids[a:b, None] != ids2
        found[a:b] = alike.sum(axis=1)
        found2 += alike.sum(axis=0)
    return found, found2


def link_counts(texts: DataFrame, originals: DataFrame, similarity: float, size: int, block_texts: int = 4096) -> DataFrame:
    """(first, content, n_links) for the texts with partners: how many other texts of the class are similar.

    ``originals`` has (first, content, n, group) of each different text. Classes are cut into blocks, and
    every two blocks of a class meet in a task of their own, which returns sums and no pairs.
    """
    block_members = block_texts * 1024
    classes = (originals.groupBy("group").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("members")).where("texts > 1")
               .withColumn("blocks", F.ceil(F.greatest(F.col("texts") / block_texts, F.col("members") / block_members)).cast("int")))
    classes = settle(classes, "classes")
    lots = 1 + (classes.agg(F.sum("members")).first()[0] or 0) // (1 << 18)
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    lot = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(lots))).otherwise(F.xxhash64("group", "block"))
    placed = settle(originals.join(classes, "group").withColumn("block", block)
                    .select(F.col("first").alias("doc_id"), "content", "group", "block", "blocks", lot.alias("lot")), "placed")

    def within(table: pa.Table) -> pa.Table:
        """The counts inside each block, and the sets of blocks that have others to meet."""
        sizes, members, content = [], [], []
        for first, last, data, offsets in text_blocks(table.column("text")):
            rows, grams = shingle_sets(data, offsets, size)
            sizes.append(np.bincount(rows, minlength=last - first))
            members.append(grams)
            sums = np.append(np.uint64(0), np.cumsum(grams, dtype=np.uint64))
            ends = np.cumsum(sizes[-1])
            content.append((sums[ends] - sums[ends - sizes[-1]]).view(np.int64))
        sizes, members, content = (np.concatenate(x) for x in (sizes, members, content))
        ids, wanted, group, block, blocks = (table.column(c).to_numpy() for c in ("doc_id", "content", "group", "block", "blocks"))
        order = np.lexsort([content, ids, block, group])
        order = order[(content == wanted)[order] & (sizes[order] > 0)]
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(x[order]) != 0 for x in (content, ids, block, group)], axis=0)
        order = order[new]  # rows with the same id may repeat a text
        begin = np.cumsum(sizes) - sizes
        cuts = np.flatnonzero((np.diff(group[order]) != 0) | (np.diff(block[order]) != 0)) + 1
        out = []
        for some in np.split(order, cuts) if len(order) else []:
            n = sizes[some]
            grams = members[np.repeat(begin[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            sets = ids[some], n, grams
            found = partners(sets, sets, similarity)[0]
            out += [(i, c, k, None, None, None, None) for i, c, k in zip(ids[some].tolist(), content[some].tolist(), found.tolist()) if k]
            if blocks[some[0]] > 1:
                packed = [np.array([len(some)]), ids[some], content[some], n, grams.view(np.int64)]
                out.append((None, None, None, *(int(x[some[0]]) for x in (group, block, blocks)), np.concatenate(packed).tobytes()))
        return counted(out, COUNTED)

    def across(table: pa.Table) -> pa.Table:
        """The counts between two blocks."""
        if table.num_rows < 2:
            return counted([], COUNTED[:3])
        sets, content = [], []
        for packed in table.column("sets"):
            values = np.frombuffer(packed.as_buffer(), np.int64)
            ids, own, sizes, grams = np.split(values[1:], values[0] * np.arange(1, 4))
            sets.append((ids, sizes, grams.view(np.uint64)))
            content.append(own)
        found = partners(*sets, similarity)
        return counted([(i, c, k) for (ids, *_), own, n in zip(sets, content, found)
                        for i, c, k in zip(ids.tolist(), own.tolist(), n.tolist()) if k], COUNTED[:3])

    known = settle(texts.join(placed, "doc_id").groupBy("lot").applyInArrow(within, ", ".join(f"`{n}` {k}" for n, k, _ in COUNTED)), "counted")
    meeting = (known.where("sets is not null").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .where("other != block").select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "sets"))
    more = meeting.groupBy("group", "low", "high").applyInArrow(across, ", ".join(f"`{n}` {k}" for n, k, _ in COUNTED[:3]))
    return (known.where("sets is null").select("first", "content", "n_links").union(more)
            .groupBy("first", "content").agg(F.sum("n_links").alias("n_links")))


def counted(rows: list[tuple], fields: list[tuple]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, _, kind) in enumerate(fields)})


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, size: int = 5, trees: int = 16, deepest: int = 8,
                           recall: float = 0.99) -> tuple[DataFrame, ...]:
    """(doc_id, class_id) for every document with an id, and three tables to count links with: the text
    (first, content) that each document holds, the different texts of each class, and their content.

    See :func:`near_duplicates` for what makes a class.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    depth = prefix_length(trees, deepest, similarity, recall)
    signed = settle(signatures(texts, size, trees, depth), "signatures")
    content = ["content", "content2"]
    originals = signed.groupBy(*content).agg(F.min("doc_id").alias("first"), F.min(F.struct("paths", "n")).alias("kept"))
    prefixes = originals.select("first", "kept.n", F.posexplode("kept.paths").alias("tree", "path"))
    meets = (prefixes.groupBy("tree", "path").agg(F.min("first").alias("low"), F.max("first").alias("high"), F.count(F.lit(1)).alias("texts"))
             .where("low < high"))
    met = settle(prefixes.join(meets, ["tree", "path"]), "met")
    # All later comparisons are among these texts, so the others are read only once more.
    texts = settle(texts.join(settle(met.select(F.col("first").alias("doc_id")).distinct(), "meeting"), "doc_id"), "texts")
    near_ends = met.select(F.col("first").alias("b"), F.explode(F.array("low", "high")).alias("a")).where("a != b")
    links = alike(texts, near_ends, similarity, size)
    copies = signed.join(originals.drop("kept"), content).select("doc_id", "first", "content")
    own = copies.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = links.union(alike(texts, apart(texts, unsettled(met, connected(links)), similarity, size), similarity, size))
    groups = connected(links.union(own))
    different = originals.select("first", "content", "kept.n").join(groups.withColumnRenamed("id", "first"), "first")
    classes = (docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select("doc_id", F.coalesce("group", "doc_id").alias("class_id")))
    return classes, copies, different, texts


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, trees: int = 16, deepest: int = 8,
                    recall: float = 0.99) -> DataFrame:
    """(doc_id, class_id, n_links) for every document with an id.

    Two texts are linked when the Jaccard similarity of their sets of ``size``-word runs (case of
    A-Z ignored) is at least ``similarity``. ``class_id`` is the smallest doc_id that a document is
    connected to by links or copies, ``n_links`` the number of different texts of the class that its
    text is linked to. Texts without words are alone; shorter ones match only their copies. Texts of any
    length count whole. Rows with the same doc_id count as one document with several texts. Other
    columns play no part, whatever their names.

    Copies collapse into one text first. In each tree, texts that share a path prefix are compared
    with the smallest and the largest id among them, so a group of any size is joined by work that
    grows with its members. Where this leaves several classes under the prefix of four or more texts,
    these are joined once more by their rarest shingles, so no link between two of these classes is
    lost. Links are then counted among all texts of a class.
    """
    classes, copies, different, texts = near_duplicate_classes(docs, similarity, size, trees, deepest, recall)
    linked = (copies.join(link_counts(texts, different, similarity, size), ["first", "content"]).distinct()
              .groupBy("doc_id").agg(F.sum("n_links").alias("n_links")))
    return classes.join(linked, "doc_id", "left").select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and the number of its links."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
