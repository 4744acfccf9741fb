"""Benchmark passages in documents, found by greedy string tiling so that reordered ones count too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import PUNCTUATION, running_hash, shingles, stretch_hash, text_blocks, words
from quarry.session import ship_package
from quarry.sources.tables import read_table


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest common runs of two word sequences, longest first, none overlapping another.

    Returns (start in ``item``, start in ``text``, length). Each round finds the longest length at
    which a window of unmarked words occurs in both, by halving the range and comparing running
    Karp-Rabin hashes, marks all such matches and goes on with what is left, down to ``least``.
    """
    sides = [item, text]
    running = [running_hash(x) for x in sides]
    free = [np.ones(len(x), bool) for x in sides]

    def windows(side: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free[side])])
        starts = np.flatnonzero(taken[size:] == taken[:-size])
        return starts, stretch_hash(running[side], starts, starts + size)

    out: list[tuple[int, int, int]] = []
    most = min(len(item), len(text))
    while True:
        low, high, best = least, most, None
        while low <= high:
            size = (low + high) // 2
            (at_item, a), (at_text, b) = windows(0, size), windows(1, size)
            common = np.isin(a, b)
            if common.any():
                best, low = (size, at_item[common], a[common], at_text, b), size + 1
            else:
                high = size - 1
        if best is None:
            return out
        size, at_item, a, at_text, b = best
        order = np.argsort(b, kind="stable")
        for start, value in zip(at_item.tolist(), a):
            if not free[0][start: start + size].all():
                continue
            for k in range(int(np.searchsorted(b, value, sorter=order)), len(b)):
                if b[order[k]] != value:
                    break
                there = int(at_text[order[k]])
                if free[1][there: there + size].all():
                    free[0][start: start + size] = free[1][there: there + size] = False
                    out.append((start, there, size))
                    break
        most = size


def _item_words(texts: list[str]) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        rows, _, _, hashes = words(data, offsets, PUNCTUATION)
        yield from np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, coverage: float = 0.5,
                      block_words: int = 2_000_000) -> DataFrame:
    """(doc_id, item_id, n_tiles, n_matched, n_item, coverage) for every document and item where tiles
    of at least ``least_words`` words cover ``coverage`` of the item.

    Words are runs of letters and digits without regard to case. Documents that share no run of
    ``least_words`` words with an item are never compared with it. Null or empty texts and items of
    fewer words match nothing; each repeated document row or item is reported. Other columns are ignored.

    Benchmark items go to the tasks in blocks of about ``block_words`` words, one scan each, so a
    benchmark of any size is matched whole while what a task holds stays bounded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", F.lower("text").alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * block_words)
    schema = "doc_id long, item_id long, n_tiles int, n_matched int, n_item int, coverage double"
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_seeds([r["item_id"] for r in own], [r["text"] for r in own], least_words))
        part = texts.mapInArrow(_matcher(shared, least_words, coverage), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _seeds(ids: list[int], texts: list[str], least: int):
    """(item ids, their words, sorted seed hashes, the item of each seed)."""
    sequences = list(_item_words(texts))
    owner, hashes = shingles(np.repeat(np.arange(len(sequences)), [len(x) for x in sequences]),
                             np.concatenate([*sequences, np.zeros(0, np.uint64)]), least)
    order = np.argsort(hashes, kind="stable")
    return ids, sequences, hashes[order], owner[order]


def _matcher(shared, least: int, coverage: float):
    def match(batches):
        ids, sequences, seeds, owner = shared.value
        for batch in batches:
            out = []
            for first, _, data, offsets in text_blocks(batch.column("text")):
                rows, _, _, hashes = words(data, offsets, PUNCTUATION, lower=False)
                of, grams = shingles(rows, hashes, least)
                left = np.searchsorted(seeds, grams)
                hit = np.flatnonzero(seeds[np.minimum(left, len(seeds) - 1)] == grams) if len(seeds) else left[:0]
                many = np.searchsorted(seeds, grams[hit], side="right") - left[hit]
                seed = np.repeat(left[hit] - np.cumsum(many) + many, many) + np.arange(many.sum())
                pairs, n = np.unique(np.stack([np.repeat(of[hit], many), owner[seed]]), axis=1, return_counts=True)
                for (row, item), shared_seeds in zip(pairs.T.tolist(), n.tolist()):
                    whole = len(sequences[item])
                    if shared_seeds * least < coverage * whole:  # too few seeds for tiles that cover enough
                        continue
                    start, end = np.searchsorted(rows, [row, row + 1])
                    found = tiles(sequences[item], hashes[start:end], least)
                    matched = sum(x[2] for x in found)
                    if found and matched >= coverage * whole:
                        out.append((batch.column("doc_id")[first + row].as_py(), ids[item], len(found), matched, whole, matched / whole))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            names = ["doc_id", "item_id", "n_tiles", "n_matched", "n_item", "coverage"]
            yield pa.record_batch([pa.array([x[i] for x in out], t) for i, t in enumerate(kinds)], names=names)

    return match


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order, with how much of it they hold."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark)
