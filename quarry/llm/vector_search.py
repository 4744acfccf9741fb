"""Nearest neighbours by cosine with one vantage-point tree per shard of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

LEAF = 64
SLACK = 1e-7  # distances come from rounded cosines


class Tree:
    """A vantage-point tree over unit vectors. Each inner node keeps one vantage point and the range
    of its distances to the near and the far half."""

    def __init__(self, units: np.ndarray):
        self.units = units
        self.root = self._grow(np.arange(len(units)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        away = distances(self.units[rows[:1]], self.units[rows])[0]
        near = away <= np.median(away)
        if near.all():
            return rows
        spans = [(away[x].min(), away[x].max()) for x in (near, ~near)]
        return rows[0], spans, self._grow(rows[near]), self._grow(rows[~near])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * a @ b.T))


class Search:
    """The best ``k`` rows of one shard for a block of queries."""

    def __init__(self, ids, vectors, query_ids, queries, k: int, factor: float):
        order = np.argsort(ids, kind="stable")
        _, same = np.unique(vectors[order], axis=0, return_inverse=True)
        # Of equal vectors only the smallest k + 1 ids can be among the k nearest of another row.
        keep = np.sort(order[pd.Series(same.ravel()).groupby(same.ravel()).cumcount().to_numpy() <= k])
        self.ids, self.vectors = ids[keep], vectors[keep]
        self.lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.query_ids, self.queries = query_ids, queries
        self.query_lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.query_units = queries / self.query_lengths[:, None]
        self.factor, self.k = factor, k
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.tree = Tree(self.vectors / self.lengths[:, None])
        self._visit(self.tree.root, np.arange(len(queries)))

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            return self._scan(node, active)
        vantage, spans, *halves = node
        away = distances(self.query_units[active], self.tree.units[[vantage]])[:, 0]
        near = away <= spans[0][1]
        for first, mask in ((0, near), (1, ~near)):
            for side in (first, 1 - first):
                low, high = spans[side]
                gap = np.maximum(low - away[mask], away[mask] - high)
                worst = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(self.best[active[mask], -1], -1)))
                self._visit(halves[side], active[mask][gap * self.factor <= worst + SLACK])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = np.einsum("ik,jk->ij", self.queries[active], self.vectors[rows])
        scores /= self.query_lengths[active][:, None] * self.lengths[rows]
        scores[self.query_ids[active][:, None] == self.ids[rows]] = -np.inf
        better = (scores >= self.best[active, -1:]).any(axis=1)
        active, scores = active[better], scores[better]
        ids = np.hstack([self.found[active], np.broadcast_to(self.ids[rows], scores.shape)])
        scores = np.hstack([self.best[active], scores])
        by_id = np.argsort(ids, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, by_id, 1), np.take_along_axis(scores, by_id, 1)
        top = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        self.best[active], self.found[active] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, shard_rows: int = 4096,
            block_rows: int = 4096, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Returns (query_id, rank, ``key``, score), ties to the smaller key. A row never finds its own key.
    ``factor`` 1 searches exactly; above 1 a subtree is skipped when its distance bound times the
    factor exceeds the best distance so far, which is faster and may miss neighbours.

    Vectors that are null, all zero or hold null or non-finite components take no part, and neither
    do rows without a key. Vectors meet only those of the same length. A repeated key counts once,
    with its smallest vector. With fewer than ``k`` candidates, all are returned.

    Every shard of about ``shard_rows`` vectors meets every block of about ``block_rows`` queries in
    a task of its own, so memory doesn't depend on the table.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        value = F.transform(F.col(vector), lambda x: x.cast("double"))
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        df = df.select(F.col(key).cast("long").alias("id"), value.alias("v"))
        df = df.where(F.col("id").isNotNull() & fine & F.exists("v", lambda x: x != 0))
        return df.groupBy("id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v"))

    rows, wanted = usable(vectors), usable(queries)
    n_shards = -(-max(1, rows.count()) // shard_rows)
    n_blocks = -(-max(1, wanted.count()) // block_rows)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.withColumn("shard", part(n_shards)).withColumn("block", every(n_blocks))
    wanted = wanted.withColumn("block", part(n_blocks)).withColumn("shard", every(n_shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "found": [], "score": []})
        s = Search(left["id"].to_numpy(), np.stack(left["v"]), right["id"].to_numpy(), np.stack(right["v"]), k, factor)
        out = pd.DataFrame({"query_id": np.repeat(s.query_ids, k), "found": s.found.ravel(), "score": s.best.ravel()})
        return out[out["score"] > -np.inf]

    meet = ["dim", "shard", "block"]
    found = rows.groupBy(*meet).cogroup(wanted.groupBy(*meet)).applyInPandas(search, "query_id long, found long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
