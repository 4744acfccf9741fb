"""Scoring text with a hashed maximum-entropy language model.

The chance of a token given the ones before it is factored: a softmax over 64 classes, whose features
are hashed n-grams and skips of the context, times the token's share of its class. The class weights
are trained by gradients that tasks sum over their documents, and applied to numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.llm.importance import kth_largest
from quarry.llm.near_duplicates import settle
from quarry.llm.words import mix, text_blocks, words
from quarry.session import ship_package
from quarry.sources.tables import read_table

END = np.uint64(1)  # the token after the last word; words have hashes of their own
SMOOTH = 0.1
HEAD = 1 << 18  # words whose counts every task holds; the counts of others are joined
GROUPED = 1 << 14  # words that get a class by what stands before them
ANCHORS = 32
ALONE = 31  # the most frequent tokens are classes of their own
CLASSES = ALONE + ANCHORS + 1  # and all other words share the last
BUCKETS = 1 << 13
CHUNK = 1 << 12
SLICES = 64
TABLE_BITS = 20
PARTS = ["_row", "_word", "_times", "_tokens", "_known", "_base", "_own"]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every token: the words of each text in lower case, then its end."""
    of, _, _, hashes = words(data, offsets)
    n = len(offsets) - 1
    rows = np.empty(len(of) + n, np.int64)
    stream = np.full(len(rows), END)
    place = np.arange(len(of)) + of
    rows[place], stream[place] = of, hashes
    rows[np.searchsorted(of, np.arange(n), side="right") + np.arange(n)] = np.arange(n)
    return rows, stream


class Vocabulary:
    """The head words by hash, with counts and classes. Unlisted words have place -1.

    Each word stands in one of two tables of ``1 << TABLE_BITS`` places, addressed by different bits of
    its hash. The few that find both places taken by more frequent words are left out of the head.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, n_tokens: int, n_words: int):
        order = np.lexsort([hashes, -counts])
        self.tables = np.full((2, 1 << TABLE_BITS), len(order), np.int32)
        left = np.arange(len(order))
        for table, slots in zip(self.tables, self._slots(hashes[order])):
            _, first = np.unique(slots[left], return_index=True)
            table[slots[left[first]]] = left[first]
            left = np.delete(left, first)
        listed = np.delete(np.arange(len(order)), left)
        new = np.full(len(order) + 1, len(listed), np.int32)
        new[listed] = np.arange(len(listed))
        self.tables = new[self.tables]
        self.hashes, self.counts = np.append(hashes[order][listed], np.uint64(0)), counts[order][listed]
        self.n_tokens, self.n_words = n_tokens, n_words
        self.classes = np.where(np.arange(len(listed)) < ALONE, np.arange(len(listed)), CLASSES - 1)

    @staticmethod
    def _slots(stream: np.ndarray) -> list[np.ndarray]:
        return [((stream >> np.uint64(shift)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64) for shift in (0, TABLE_BITS)]

    def places(self, stream: np.ndarray) -> np.ndarray:
        """The rank by frequency of each token, or -1."""
        one, two = (table[slots] for table, slots in zip(self.tables, self._slots(stream)))
        return np.where(self.hashes[one] == stream, one, np.where(self.hashes[two] == stream, two, -1))

    def group(self, after: np.ndarray) -> None:
        """Class the words up to rank GROUPED by the anchor that stands before them most beyond
        chance; ``after`` counts (rank of the word, rank of the anchor)."""
        share = (after + 0.05) / (after.sum(axis=0) + 1.0)
        for rank in range(ALONE, min(GROUPED, len(self.counts))):
            if after[rank].any():
                self.classes[rank] = ALONE + int(share[rank].argmax())

    def within(self) -> tuple[np.ndarray, float]:
        """log10 of each head word's share of its class, and of the divisor of the last class, which
        also holds the words outside the head and one place for all unseen words."""
        totals = np.bincount(self.classes, self.counts + SMOOTH, CLASSES)
        last = self.classes == CLASSES - 1
        totals[-1] = self.n_tokens - self.counts[~last].sum() + SMOOTH * (self.n_words - (~last).sum() + 1)
        return np.log10((self.counts + SMOOTH) / totals[self.classes]), float(np.log10(totals[-1]))

    def class_shares(self) -> np.ndarray:
        known = np.bincount(self.classes, self.counts, CLASSES)
        known[-1] += self.n_tokens - self.counts.sum()
        return (known + 1) / (known.sum() + CLASSES)


def contexts(rows: np.ndarray, stream: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Four hashed features of each token's context: the word before it, the classes of the two
    before it, and two skips, the classes three and four, and five and six tokens back."""
    def back(values: np.ndarray, n: int, none: int) -> np.ndarray:
        out = np.full(len(values), none, values.dtype)
        same = rows[n:] == rows[:-n] if n < len(rows) else rows[:0].astype(bool)
        out[n:][same] = values[: len(same)][same]
        return out

    pairs = [back(classes, n, CLASSES) * (CLASSES + 1) + back(classes, n + 1, CLASSES) for n in (1, 3, 5)]
    keys = [back(stream, 1, 0), *(p.astype(np.uint64) for p in pairs)]
    return np.stack([mix(k * np.uint64(4) + np.uint64(i)) % np.uint64(BUCKETS) for i, k in enumerate(keys)]).astype(np.int64)


def class_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The softmax over classes for each column of ``features``; the last row of ``weights`` is the bias."""
    raw = weights.take(features[0], axis=0)
    raw += weights[-1]
    for f in features[1:]:
        raw += weights.take(f, axis=0)
    np.exp(raw, out=raw)  # trained weights are small enough for exp
    raw /= raw.sum(axis=1, keepdims=True)
    return raw


def gradient(vocabulary: Vocabulary, weights: np.ndarray, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each feature bucket, how often each class was seen and how often the model expected it."""
    seen, expected = np.zeros(BUCKETS * CLASSES), np.zeros((BUCKETS, CLASSES), np.float32)
    for data, offsets in blocks:
        rows, stream = tokens(data, offsets)
        at = vocabulary.places(stream)
        classes = np.where(at >= 0, vocabulary.classes[at], CLASSES - 1)
        features = contexts(rows, stream, classes)
        for f in features:
            seen += np.bincount(f * CLASSES + classes, minlength=len(seen))
        for first in range(0, len(rows), CHUNK):
            some = features[:, first: first + CHUNK]
            chances = class_chances(weights, some)
            for f in some:
                order = np.argsort(f.astype(np.uint16), kind="stable")  # a radix sort
                ends = np.flatnonzero(np.diff(f[order], append=-1))
                running = chances.take(order, axis=0)
                running = np.add.accumulate(running, axis=0, out=running).take(ends, axis=0)
                running[1:] -= running[:-1].copy()
                expected[f[order][ends]] += running
    return np.hstack([seen.reshape(BUCKETS, CLASSES), expected])


def summed(docs: DataFrame, make, shape: tuple[int, int]) -> np.ndarray:
    """Sum over all tasks of the table that ``make(blocks of text)`` returns for each one's documents.

    Tables travel in slices, and a task adds the slices it gets as they arrive, so neither a task nor
    the driver holds more than one whole table.
    """
    def parts(batches):
        total = np.zeros(shape, np.float32)
        for batch in batches:
            total += make((data, offsets) for _, _, data, offsets in text_blocks(batch.column("text")))
        cut = np.array_split(total, SLICES)
        for i in range(SLICES):
            if cut[i].any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([cut[i].tobytes()], pa.binary())], names=["slice", "part"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("slice").to_pylist(), batch.column("part")):
                totals[i] = totals.get(i, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(float)
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())],
                              names=["slice", "part"])

    schema = "slice int, part binary"
    found = docs.select("text").mapInArrow(parts, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    total = np.zeros(shape)
    cut = np.array_split(total, SLICES)
    for row in found:
        cut[row["slice"]][:] = np.frombuffer(row["part"], np.float32).reshape(cut[row["slice"]].shape)
    return total


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each token occurs, by hash."""
    def count(batches):
        for batch in batches:
            found = [np.unique(tokens(data, offsets)[1], return_counts=True) for _, _, data, offsets in text_blocks(batch.column("text"))]
            if found:
                hashes, back = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                n = np.bincount(back, np.concatenate([f[1] for f in found])).astype(np.int64)
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, counts: DataFrame, rounds: int = 4) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and the class weights learned from ``docs``.

    Each round sums the gradient over another part of the documents, all of them in ``rounds``
    rounds, and moves each weight by its gradient divided by its expected count.
    """
    spark = docs.sparkSession
    n_words, n_tokens = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    least = kth_largest(counts.select(F.col("n").cast("double")), "n", HEAD + 1) if n_words > HEAD else 0
    head = counts.where(F.col("n") > least).toPandas()  # at most HEAD rows
    vocabulary = Vocabulary(head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64), n_tokens or 0, n_words)
    if not len(head):
        return vocabulary, np.zeros((BUCKETS + 1, CLASSES), np.float32)
    shared = spark.sparkContext.broadcast(vocabulary)

    def neighbours(blocks):
        after = np.zeros(GROUPED * ANCHORS)
        for data, offsets in blocks:
            rows, stream = tokens(data, offsets)
            rank = shared.value.places(stream)
            use = (rank[1:] >= 0) & (rank[1:] < GROUPED) & (rank[:-1] >= 0) & (rank[:-1] < ANCHORS) & (rows[1:] == rows[:-1])
            after += np.bincount(rank[1:][use] * ANCHORS + rank[:-1][use], minlength=len(after))
        return after.reshape(GROUPED, ANCHORS)

    vocabulary.group(summed(docs, neighbours, (GROUPED, ANCHORS)))
    weights = np.zeros((BUCKETS + 1, CLASSES), np.float32)
    weights[-1] = np.log(vocabulary.class_shares())
    for part in range(rounds):
        model = spark.sparkContext.broadcast((vocabulary, weights))
        some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == part)
        table = summed(some, lambda blocks, model=model: gradient(*model.value, blocks), (BUCKETS, 2 * CLASSES))
        seen, expected = table[:, :CLASSES], table[:, CLASSES:]
        weights = weights.copy()
        weights[:-1] += np.clip((seen - expected) / (2 * (expected + 5)), -1, 1)
        model.unpersist()
    return vocabulary, weights


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` the log10 probability of its text under the model trained on
    ``learn_from`` (``score``) and under smoothed word counts alone (``base_score``), with ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``train_tokens``.

    Null and empty texts hold one token, their end. Repeated rows each get their score. Words are told
    apart by 64-bit hashes. Without training texts every token is unseen. ``text`` is dropped and
    columns named like the added ones are replaced.

    Tasks hold the counts of the most frequent words only. The other words of each text are joined to
    the full table of counts, in which none of them is frequent.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = settle(count_words(learn_from), "word-counts")
    vocabulary, weights = train(learn_from, counts)
    model = spark.sparkContext.broadcast((vocabulary, weights))
    divisor = float(np.log10(vocabulary.n_tokens + SMOOTH * (vocabulary.n_words + 1)))

    def score(batches):
        vocabulary, weights = model.value
        within, last_divisor = vocabulary.within()
        log_counts = np.log10(vocabulary.counts + SMOOTH)
        for batch in batches:
            ids = batch.column("_row").to_numpy()
            for first, last, data, offsets in text_blocks(batch.column("text")):
                n = last - first
                rows, stream = tokens(data, offsets)
                if len(vocabulary.counts):
                    at = vocabulary.places(stream)
                    listed = at >= 0
                    classes = np.where(listed, vocabulary.classes[at], CLASSES - 1)
                    own = np.where(listed, within[at], -last_divisor)
                    base = np.where(listed, log_counts[at], 0.0) - divisor
                    features = contexts(rows, stream, classes)
                    for a in range(0, len(rows), CHUNK):
                        chances = class_chances(weights, features[:, a: a + CHUNK])
                        own[a: a + CHUNK] += np.log10(chances[np.arange(len(chances)), classes[a: a + CHUNK]])
                else:
                    listed, own = np.zeros(len(rows), bool), np.full(len(rows), -last_divisor)
                    base = np.full(len(rows), -divisor)
                sums = [np.bincount(rows, x, n) for x in (np.ones(len(rows)), listed, base, own)]
                rare = pd.DataFrame({"row": rows[~listed], "word": stream[~listed].view(np.int64)}).value_counts(sort=False)
                of, word = (rare.index.get_level_values(i).to_numpy(np.int64) for i in (0, 1))
                # A row for each text with its sums, under a key of its own, and one for each rare word.
                empty = np.zeros(len(of))
                keys = np.concatenate([mix(ids[first:last].astype(np.uint64)).view(np.int64), word])
                columns = [np.concatenate([ids[first:last], ids[first:last][of]]), keys,
                           np.concatenate([np.zeros(n, np.int64), rare.to_numpy(np.int64)]),
                           *(np.concatenate([s, empty]) for s in sums)]
                others = [pa.concat_arrays([batch.column(c).slice(first, n), pa.nulls(len(of), batch.column(c).type)]) for c in kept]
                yield pa.record_batch([*others, *map(pa.array, columns)], names=[*kept, *PARTS])

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c != "text" and c not in added]
    numbered = docs.select(*kept, "text", F.monotonically_increasing_id().alias("_row"))
    schema = StructType([StructField(c, docs.schema[c].dataType) for c in kept]
                        + [StructField(c, LongType() if i < 3 else DoubleType()) for i, c in enumerate(PARTS)])
    parts = numbered.mapInArrow(score, schema)
    rare = F.col("_times") * F.log10(F.coalesce("_n", F.lit(0)) + SMOOTH)
    counts = counts.withColumnsRenamed({"word": "_word", "n": "_n"})
    return parts.join(counts, "_word", "left").groupBy("_row").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in kept),
        F.sum("_tokens").cast("long").alias("n_tokens"),
        F.sum(F.col("_known") + F.when(F.col("_n").isNotNull(), F.col("_times")).otherwise(0)).cast("long").alias("n_known"),
        F.lit(int(vocabulary.n_tokens)).cast("long").alias("train_tokens"),
        F.sum(F.col("_base") + rare).alias("base_score"), F.sum(F.col("_own") + rare).alias("score")).drop("_row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document; a tenth of them is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    docs = docs.withColumn("held_out", held_out)
    return score_texts(docs, docs.where(~F.col("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
