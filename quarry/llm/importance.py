"""Quality selection by importance resampling: how much likelier a text is under good than raw text.

Words and word pairs are hashed into buckets. Two bucket models, one of labelled good documents and
one of all documents, give each document a log weight, and Gumbel top-k draws the kept ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, shingles, text_blocks, words
from quarry.session import fresh_dir, ship_package
from quarry.sources.tables import read_table

BUCKETS = 1 << 16
BLOCK = 1 << 19  # bytes of text whose words are hashed at once; their numbers take many times that
PRIOR = 2.0  # occurrences as expected that each bucket counts besides those seen


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each word, word pair and immediate repetition; case counts."""
    rows, _, _, hashes = words(data, offsets, lower=False)
    pair_rows, pairs = shingles(rows, hashes, 2)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) if len(rows) else rows
    buckets = np.concatenate([hashes, pairs, np.zeros(len(again), np.uint64)]) % np.uint64(BUCKETS)
    return np.concatenate([rows, pair_rows, rows[again]]), buckets.astype(np.int64)


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact k-th largest value of a double column; each round narrows the range with one small count."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = (df.where(F.col(column).between(low, high)).groupBy(slot.alias("slot"))
                  .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for row in sorted(counts, key=lambda r: -r["slot"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
    return low


def select_by_importance(docs: DataFrame, labels: DataFrame, sample: int = 20_000, temperature: float = 0.25,
                         seed: int = 17) -> DataFrame:
    """The rows of ``docs`` drawn by Gumbel top-k, with all their columns and ``log_weight``.

    The target model is fitted on at most ``sample`` labelled documents (those with ``quality`` 1),
    the raw model on all documents. k is the number of documents whose weight lies on the good side
    of the point that best parts the labelled ones. ``temperature`` scales the Gumbel noise: at 1
    documents are drawn in proportion to their weight, near 0 the k heaviest are taken.

    Null and empty texts have weight 0. Equal rows share one draw, so ties at the cut are all kept.
    Without labels of both kinds there is nothing to tell apart and every document is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    some = (labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
            .limit(sample).collect())
    ids, is_good = np.array([(r["doc_id"], r["quality"] == 1) for r in some], np.int64).reshape(-1, 2).T
    held = np.arange(len(ids)) % 4 == 0  # these set the cut, the others fit the target model
    good = ids[(is_good == 1) & ~held]
    if not len(good) or not (is_good[held] == 0).any():
        return docs.withColumn("log_weight", F.lit(0.0))
    shared = spark.sparkContext.broadcast(good)  # at most ``sample`` ids
    slim = docs.select(F.col("doc_id").cast("long"), "text")

    def count(batches):
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(), shared.value)
            for first, last, data, offsets in text_blocks(batch.column("text"), BLOCK):
                rows, buckets = features(data, offsets)
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[chosen[first:last][rows]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.record_batch([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])

    counts = (slim.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket")
              .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    expected = raw * (target.sum() / max(1, raw.sum()))
    ratio = spark.sparkContext.broadcast(np.log((target + PRIOR) / (expected + PRIOR)))

    def weigh(batches):
        """Add each document's log weight and the weight with its Gumbel noise."""
        for batch in batches:
            weight = np.zeros(batch.num_rows)
            for first, last, data, offsets in text_blocks(batch.column("text"), BLOCK):
                rows, buckets = features(data, offsets)
                weight[first:last] = np.bincount(rows, ratio.value[buckets], minlength=last - first)
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            chance = ((mix(ids.astype(np.uint64) * np.uint64(2) + np.uint64(2 * seed + 1)) >> np.uint64(11)) + 0.5) / 2.0**53
            drawn = weight - temperature * np.log(-np.log(chance))
            yield batch, weight, drawn

    def scores(batches):
        for batch, weight, drawn in weigh(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(weight), pa.array(drawn)], names=["doc_id", "weight", "drawn"])

    folder = fresh_dir(spark, "importance")
    slim.mapInArrow(scores, "doc_id long, weight double, drawn double").write.parquet(folder)
    scored = spark.read.parquet(folder)
    k = scored.where(F.col("weight") >= parting_point(scored, ids[held], is_good[held])).count()
    if not k:
        return docs.withColumn("log_weight", F.lit(0.0)).limit(0)
    cut = kth_largest(scored, "drawn", k)

    names = [c for c in docs.columns if c != "log_weight"]

    def keep(batches):
        for batch, weight, drawn in weigh(batches):
            columns = [*(batch.column(c) for c in names), pa.array(weight)]
            yield pa.record_batch(columns, names=[*names, "log_weight"]).filter(pa.array(drawn >= cut))

    kept = docs.select(*names)
    return kept.mapInArrow(keep, kept.withColumn("log_weight", F.lit(0.0)).schema)


def parting_point(scored: DataFrame, ids: np.ndarray, is_good: np.ndarray) -> float:
    """The weight that leaves the fewest labelled documents on the wrong side; of several the middle one."""
    known = scored.sparkSession.createDataFrame([(int(i), int(v)) for i, v in zip(ids, is_good)], "doc_id long, good int")
    found = scored.join(F.broadcast(known), "doc_id").select("weight", "good").toPandas().sort_values("weight")
    weights, good = found["weight"].to_numpy(), found["good"].to_numpy()
    if not len(good) or good.all():
        return -np.inf
    wrong = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum((1 - good)[::-1])[::-1], [0]])
    at = int(np.flatnonzero(wrong == wrong.min()).mean())
    return float(weights[max(at - 1, 0): at + 1].mean()) if at < len(weights) else np.inf


def select_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by importance resampling towards labelled good text, with their log weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return select_by_importance(docs, read_table(spark, data_dir, "labels")).drop("text")
