"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are whole inner products of anchors and candidates, computed tile by tile with Strassen's
multiplication. Each tile returns only its best rows, and lists of best rows merge into one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package, stored_frame

#: Sides up to this are multiplied directly.
DIRECT = 32
#: Anchors and candidates that are multiplied at once.
TILE = 512, 2048
NOTHING = np.iinfo(np.int64).min  # the score of a row that may not be chosen


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The int64 product; by way of floating point where every sum is a whole number that a double holds."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices of any shape, by seven products of halves instead of eight.

    Odd sides get a row or column of zeros. Sums of halves may wrap around, which cancels out: the
    result is exact whenever it fits 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if not m * k * n:
        return np.zeros((m, n), np.int64)
    if min(m, k, n) <= DIRECT:
        return product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :h], a[:i, h:], a[i:, :h], a[i:, h:]
    b11, b12, b21, b22 = b[:h, :j], b[:h, j:], b[h:, :j], b[h:, j:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def whole(vectors: pd.Series, scale: float) -> np.ndarray:
    """A row of whole numbers for each vector; shorter vectors end in zeros."""
    size = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return np.floor(out * scale).astype(np.int64)


def tiles(candidates: pd.DataFrame, anchors: pd.DataFrame, scale: float):
    """(anchor rows, candidate rows by id, scores) for every tile of a block."""
    candidates = candidates.sort_values("id")
    left, right = whole(anchors["v"], scale), whole(candidates["v"], scale)
    size = min(left.shape[1], right.shape[1])  # what lies beyond meets zeros
    left, right = left[:, :size], np.ascontiguousarray(right[:, :size].T)
    for a in range(0, len(anchors), TILE[0]):
        for c in range(0, len(candidates), TILE[1]):
            yield (anchors.iloc[a: a + TILE[0]], candidates.iloc[c: c + TILE[1]],
                   strassen(left[a: a + TILE[0]], right[:, c: c + TILE[1]]))


def best_first(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's scores in falling order, with their columns; equal scores keep the order of columns."""
    order = np.argsort(~scores, axis=1, kind="stable")  # ~x falls as x grows and never overflows
    return order, np.take_along_axis(scores, order, 1)


def positives_of(tile, k: int) -> pd.DataFrame:
    anchors, candidates, scores = tile
    ids = candidates["id"].to_numpy()
    same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
    scores = np.where(same & (anchors["id"].to_numpy()[:, None] != ids), scores, NOTHING)
    order, scores = (x[:, :k] for x in best_first(scores))
    row, at = np.nonzero(scores != NOTHING)
    return pd.DataFrame({"anchor_id": anchors["id"].to_numpy()[row], "found": ids[order[row, at]], "score": scores[row, at]})


def negatives_of(tile, k: int, window: tuple[int, int]) -> pd.DataFrame:
    """The best ``k`` rows of another label in the window below each positive of each anchor."""
    anchors, candidates, scores = tile
    ids = candidates["id"].to_numpy()
    other = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
    order, scores = best_first(np.where(other, scores, NOTHING))
    out = []
    for i, positives in enumerate(anchors["positives"]):
        row = scores[i]
        for positive in positives:
            p = int(positive["score"])
            low, high = -(-p * window[0] // 100), p * window[1] // 100  # Python's whole numbers have no bound
            first = len(row) - np.searchsorted(row[::-1], high, side="right")
            for at in range(first, min(first + k, len(row))):
                if row[at] < low or row[at] == NOTHING:
                    break
                out.append((anchors["id"].iat[i], positive["id"], p, ids[order[i, at]], row[at]))
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256.0, block_rows: int = 8192,
                        key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows that meet the SQL condition ``anchors``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of them come the highest
    ``negatives`` rows of other labels whose score lies between ``window`` per cent of the positive's.
    The score is the inner product of the vectors, each component times ``scale`` and rounded down.
    Ties go to the smaller key; fewer rows are returned where there are fewer.

    Rows with a null key, label or vector, or with a null or non-finite component take no part, nor do
    vectors whose squared length doesn't fit 64 bits, so every score does. Shorter vectors count
    as ending in zeros. A repeated key counts once, with its smallest label and vector. Other columns
    play no part.

    Every block of anchors meets every block of candidates in a task of its own, so memory doesn't
    depend on the table or on how many rows share a label.
    """
    ship_package(vectors.sparkSession)
    chosen = vectors.where(anchors).select(F.col(key).cast("long").alias("id")).distinct()
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine).where(squares < 2.0**63)
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    rows = stored_frame(rows, "vectors")
    asking = stored_frame(rows.join(chosen, "id"), "anchors")
    n_blocks = -(-max(1, rows.count()) // block_rows)
    n_groups = -(-max(1, asking.count()) // block_rows)

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def meet(asking: DataFrame, tile, schema: str) -> DataFrame:
        def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([tile(t) for t in tiles(left, right, scale)] or [tile((right[:0], left[:0], np.zeros((0, 0), np.int64)))])

        left = rows.withColumn("block", part(n_blocks)).withColumn("group", every(n_groups))
        right = asking.withColumn("group", part(n_groups)).withColumn("block", every(n_blocks))
        return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(search, schema)

    found = meet(asking, lambda t: positives_of(t, positives), "anchor_id long, found long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "found")
    listed = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct(F.col("found").alias("id"), "score")).alias("positives")))
    asking = stored_frame(asking.join(listed, "id"), "positives")
    found = meet(asking, lambda t: negatives_of(t, negatives, window),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
