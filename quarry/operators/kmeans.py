"""Seeded k-means (Lloyd's algorithm) under squared-L2 or L1 cost.

Each step assigns every point to its nearest centroid (ties to the lowest id) and moves each
centroid to the per-dimension mean of its points; under L1 too, so L1 runs are not k-medians
and their cost may rise. A centroid without points is dropped and the others keep their ids.
Iteration i's cost is the cost of the assignment to the centroids after i steps.

Execution: the valid points are persisted once. A step is one Spark job: ``mapInPandas``
assigns each Arrow batch of points for every run (seed set x metric) with numpy against the
few centroids and folds the batch into per-cluster partial sums, so a partition emits at
most runs x k rows. Spark adds those rows per (run, cluster), and the driver receives one row
per cluster, whose mean is the next centroid. Distances computed with JVM
expressions were measured first: unrolled literals recompile a huge expression every step
and higher-order array functions are interpreted, both several times slower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package

METRICS = ("L2", "L1")
DIFFERENCES = 1 << 20  # numbers held at once to find distances


def finite_vector(col: str, dims: int) -> tuple[Column, Column]:
    """(has the right length, holds only finite numbers) for an array column."""
    right_length = F.size(col) == dims
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return right_length, finite


def validate_points(points: DataFrame, dims: int, col: str = "features") -> tuple[DataFrame, DataFrame]:
    """Split points into (accepted, quarantined with ``reason``): length first, then values."""
    right_length, finite = finite_vector(col, dims)
    reason = F.when(~right_length, F.lit("length")).when(~finite, F.lit("non-finite value"))
    tagged = points.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def validate_seeds(seeds: DataFrame, dims: int, col: str = "centroid") -> tuple[DataFrame, DataFrame]:
    """Keep only seed sets whose centroids all hold ``dims`` finite values; reject the rest."""
    right_length, finite = finite_vector(col, dims)
    ok = (right_length & finite).cast("int")
    per_set = F.min(ok).over(Window.partitionBy("seed_set"))
    tagged = seeds.withColumn("_set_ok", per_set)
    accepted = tagged.filter(F.col("_set_ok") == 1).drop("_set_ok")
    rejected = tagged.filter(F.col("_set_ok") == 0).drop("_set_ok").withColumn(
        "reason", F.lit("seed set with unequal or non-finite centroids"))
    return accepted, rejected


def collect_centroids(seeds: DataFrame, keys: Sequence[str] = ("seed_set",),
                      col: str = "centroid") -> dict[tuple, dict[int, list[float]]]:
    """Bring the centroid table, which is the model to start from, to the driver: {key: {cluster_id: vector}}."""
    rows = seeds.select(*keys, "cluster_id", col).collect()
    out: dict[tuple, dict[int, list[float]]] = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in keys), {})[int(r["cluster_id"])] = [float(v) for v in r[col]]
    return out


@dataclass
class Run:
    """One k-means run: a seed set, a metric, and its state."""
    seed_set: str
    metric: str
    centroids: dict[int, list[float]]
    costs: list[float] = field(default_factory=list)
    settled: dict[int, list[float]] = field(default_factory=dict)  # the centroids that the last cost belongs to


def _distances(x: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """(points x centroids) squared-L2 or L1 distances, from a few points at a time: their differences
    from all centroids take as many times the room of a point as there are centroids."""
    out = np.empty((len(x), len(c)))
    step = max(1, DIFFERENCES // max(1, c.size))
    for first in range(0, len(x), step):
        diff = x[first: first + step, None, :] - c[None, :, :]
        out[first: first + step] = (np.square(diff, out=diff) if metric == "L2" else np.abs(diff, out=diff)).sum(axis=2)
    return out


def _nearest(x: np.ndarray, ids: np.ndarray, c: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid (first of equals, ids being ascending) and its distance."""
    d = _distances(x, c, metric)
    pick = d.argmin(axis=1)
    return pick, d[np.arange(len(x)), pick]


def _specs(runs: Sequence[Run]) -> list[tuple[str, str, np.ndarray, np.ndarray]]:
    out = []
    for r in runs:
        if r.centroids:
            ids = np.array(sorted(r.centroids), dtype=np.int64)
            out.append((r.seed_set, r.metric, ids, np.array([r.centroids[j] for j in ids], dtype=float)))
    return out


def _matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.array(pdf[col].tolist(), dtype=float) if len(pdf) else np.zeros((0, 0))


def partial_sums(points: DataFrame, runs: Sequence[Run], dims: int, col: str = "features") -> DataFrame:
    """Per-partition partial totals (seed_set, metric, cluster_id, totals); ``totals`` holds the
    number of points, their cost and their sum in each dimension."""
    ship_package(points.sparkSession)
    specs = _specs(runs)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = [np.zeros((len(ids), dims + 2)) for _, _, ids, _ in specs]
        for pdf in batches:
            x = _matrix(pdf, col)
            if not len(x):
                continue
            for (_, m, ids, c), total in zip(specs, acc):
                pick, cost = _nearest(x, ids, c, m)
                onehot = np.zeros((len(ids), len(x)))
                onehot[pick, np.arange(len(x))] = 1.0
                total += onehot @ np.column_stack([np.ones(len(x)), cost, x])
        rows = [(s, m, int(j), total[i]) for (s, m, ids, _), total in zip(specs, acc)
                for i, j in enumerate(ids) if total[i, 0]]
        yield pd.DataFrame(rows, columns=["seed_set", "metric", "cluster_id", "totals"])

    return points.select(col).mapInPandas(fold, "seed_set string, metric string, cluster_id int, totals array<double>")


def step_totals(points: DataFrame, runs: Sequence[Run], dims: int, col: str = "features") -> DataFrame:
    """(seed_set, metric, cluster_id, n, cost, centroid): the points' totals per cluster, with
    the new centroid as their mean."""
    cluster = ["seed_set", "metric", "cluster_id"]
    summed = (partial_sums(points, runs, dims, col).repartition(*cluster)
              .select(*cluster, F.posexplode("totals").alias("place", "value"))
              .groupBy(*cluster, "place").agg(F.sum("value").alias("value"))
              .groupBy(*cluster).agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("t")))
    n = F.col("t")[0]
    return summed.select(*cluster, n.cast("long").alias("n"), F.col("t")[1].alias("cost"),
                         F.transform(F.slice("t", 3, dims), lambda v: v / n).alias("centroid"))


def assign(points: DataFrame, runs: Sequence[Run], col: str = "features", key: str = "point_id") -> DataFrame:
    """One row per point and run: (seed_set, metric, point_id, cluster_id, cost), where cost
    is the squared distance under L2 and the L1 distance under L1."""
    ship_package(points.sparkSession)
    specs = _specs(runs)
    schema = f"seed_set string, metric string, {key} long, cluster_id int, cost double"

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = _matrix(pdf, col)
            for s, m, ids, c in specs:
                if not len(x):
                    continue
                pick, cost = _nearest(x, ids, c, m)
                yield pd.DataFrame({"seed_set": s, "metric": m, key: pdf[key].to_numpy(),
                                    "cluster_id": ids[pick].astype("int32"), "cost": cost})

    return points.select(key, col).mapInPandas(label, schema)


def spread_points(points: DataFrame) -> DataFrame:
    """Give the loop at least one partition per core; large inputs keep their file splits."""
    spark = points.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        return points.repartition(cores)
    return points


def run_kmeans(points: DataFrame, runs: Sequence[Run], iterations: int, dims: int,
               col: str = "features") -> list[Run]:
    """Advance every run ``iterations`` steps, recording iterations + 1 costs per run."""
    cached = spread_points(points.select(col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for it in range(iterations + 1):
            clusters: dict[tuple[str, str], list] = {}
            for row in step_totals(cached, runs, dims, col).collect():
                clusters.setdefault((row["seed_set"], row["metric"]), []).append(row)
            for r in runs:
                found = sorted(clusters.get((r.seed_set, r.metric), []), key=lambda row: row["cluster_id"])
                r.costs.append(float(sum(row["cost"] for row in found)))
                if it < iterations:
                    r.centroids = {row["cluster_id"]: list(row["centroid"]) for row in found}
    finally:
        cached.unpersist()
    return list(runs)


def runs_from_seeds(centroid_sets: Mapping[tuple, Mapping[int, list[float]]],
                    metrics: Sequence[str] = METRICS) -> list[Run]:
    return [Run(key[0], m, dict(cents)) for key, cents in sorted(centroid_sets.items()) for m in metrics]


def far_points(points: DataFrame, known: np.ndarray, n: int, seed: int, dims: int, col: str = "features") -> np.ndarray:
    """``n`` random points, likelier the larger their squared distance to the nearest ``known`` one.

    Each point draws the key log(u) / distance and the highest keys win, so samples of parts merge
    into a sample of all. The draw depends on the point, not on where it is stored.
    """
    ship_package(points.sparkSession)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = _matrix(pdf, col)
            if not len(x):
                continue
            weight = _nearest(x, np.arange(len(known)), known, "L2")[1] if len(known) else np.ones(len(x))
            with np.errstate(divide="ignore"):
                keys = np.log(pdf["u"].to_numpy()) / weight
            top = np.argsort(-keys, kind="stable")[:n]
            top = top[weight[top] > 0]
            if len(top):
                yield pd.DataFrame({"key": keys[top], "point": list(x[top])})

    chance = (F.shiftrightunsigned(F.xxhash64(col, F.lit(seed)), 11) + F.lit(1)) / F.lit(2.0**53 + 1)
    found = points.select(col, chance.alias("u")).mapInPandas(draw, "key double, point array<double>")
    picked = found.orderBy(F.desc("key"), "point").limit(n).collect()
    return np.unique(np.array([r["point"] for r in picked], dtype=float).reshape(-1, dims), axis=0)


def weighted_start(x: np.ndarray, weight: np.ndarray, k: int, tries: int, rng: np.random.Generator) -> np.ndarray:
    """The best of ``tries`` weighted k-means runs over the few rows of ``x``, each from a k-means++ start."""
    best, least = x[:0], math.inf
    for _ in range(tries):
        c = x[[rng.choice(len(x), p=weight / weight.sum())]]
        while len(c) < k:
            far = _nearest(x, np.arange(len(c)), c, "L2")[1] * weight
            if far.sum() <= 0:
                break
            c = np.vstack([c, x[rng.choice(len(x), p=far / far.sum())]])
        cost = math.inf
        while True:
            pick, d = _nearest(x, np.arange(len(c)), c, "L2")
            before, cost = cost, float(d @ weight)
            if cost >= before * (1 - 1e-6):
                break
            c = np.array([np.average(x[pick == j], axis=0, weights=weight[pick == j]) for j in np.unique(pick)])
        if cost < least:
            best, least = c, cost
    return best


def cost_by_k(points: DataFrame, ks: Sequence[int], dims: int, seed: int = 1337, rounds: int = 5,
              least_gain: float = 0.01, tries: int = 10, col: str = "features") -> list[Run]:
    """One finished run for each k: its centroids, and as last cost their own.

    All k start from one random sketch of the points: a few hundred far-apart points, each weighted by
    how many lie nearest to it. From there every scan of the points advances all k by one step, until a
    step lowers none of the costs by more than ``least_gain``.
    """
    cached = spread_points(points.select(col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sketch = far_points(cached, np.zeros((0, dims)), 1, seed, dims, col)
        if not len(sketch):
            return []
        for i in range(rounds):
            more = far_points(cached, sketch, 2 * max(ks), seed + i + 1, dims, col)
            sketch = np.unique(np.vstack([sketch, more]), axis=0)
        counts = step_totals(cached, [Run("sketch", "L2", dict(enumerate(sketch)))], dims, col).collect()
        rows = sorted((r["cluster_id"], r["n"]) for r in counts)
        x, weight = sketch[[j for j, _ in rows]], np.array([n for _, n in rows], dtype=float)
        rng = np.random.default_rng(seed)
        done, open_runs = [], [Run(str(k), "L2", dict(enumerate(weighted_start(x, weight, k, tries, rng)))) for k in ks]
        while open_runs:
            moved: dict[str, list] = {r.seed_set: [] for r in open_runs}
            for row in step_totals(cached, open_runs, dims, col).collect():
                moved[row["seed_set"]].append(row)
            going = []
            for r in open_runs:
                cost = float(sum(row["cost"] for row in moved[r.seed_set]))
                if r.costs and cost >= r.costs[-1] * (1 - least_gain):
                    done.append(r)
                    continue
                following = {row["cluster_id"]: list(row["centroid"]) for row in moved[r.seed_set]}
                r.costs.append(cost)
                r.settled, r.centroids = r.centroids, following
                going.append(r)
            open_runs = going
        for r in done:
            r.centroids = r.settled
        return sorted(done, key=lambda r: int(r.seed_set))
    finally:
        cached.unpersist()
