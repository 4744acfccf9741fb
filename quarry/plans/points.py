"""Seeded k-means over the point table, from the two stored seed sets, under L2 and L1.

Points must hold exactly 58 finite values; other rows are quarantined. The seed table holds
two sets of ten centroids (``random`` and ``spread``), numbered by position.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import kmeans as km
from quarry.session import fresh_dir
from quarry.sources.files import write_lines
from quarry.sources.tables import centroid_seeds, kmeans_points

DIMS = 58
ITERATIONS = 20
RANDOM_INIT_K = 10
RANDOM_INIT_SEED = 1337


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points holding exactly 58 finite values."""
    accepted, _ = km.validate_points(kmeans_points(spark, data_dir).select("point_id", "features"), DIMS)
    return accepted


def load_points(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Points with 58 finite values; the others are written to quarantine with the reason."""
    accepted, rejected = km.validate_points(kmeans_points(spark, data_dir).select("point_id", "features"), DIMS)
    rejected.write.parquet(quarantine_dir or fresh_dir(spark, "points_quarantine"))
    return accepted


def load_centroid_seeds(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Seed centroids by set and position; a set with a bad centroid is rejected whole."""
    seeds = centroid_seeds(spark, data_dir).select("seed_set", "cluster_id", "centroid")
    accepted, rejected = km.validate_seeds(seeds, DIMS)
    rejected.write.parquet(quarantine_dir or fresh_dir(spark, "seeds_quarantine"))
    return accepted


def _runs(spark: SparkSession, data_dir: str, metrics=km.METRICS) -> list[km.Run]:
    seeds, _ = km.validate_seeds(centroid_seeds(spark, data_dir).select("seed_set", "cluster_id", "centroid"), DIMS)
    return km.runs_from_seeds(km.collect_centroids(seeds), metrics)


def nearest_seed_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest seed of every point per seed set and metric, with the (unsquared) distance."""
    assigned = km.assign(valid_points(spark, data_dir), _runs(spark, data_dir))
    distance = F.when(F.col("metric") == "L2", F.sqrt("cost")).otherwise(F.col("cost"))
    return assigned.select("seed_set", "metric", "point_id", "cluster_id", distance.alias("distance"))


def seed_clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each seed set under each metric before any update: one aggregate."""
    totals = km.step_totals(valid_points(spark, data_dir), _runs(spark, data_dir), DIMS)
    return totals.groupBy("seed_set", "metric").agg(F.sum("cost").alias("cost"))


def centroid_update_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids after one assignment-and-mean step: one aggregate over the assignment."""
    totals = km.step_totals(valid_points(spark, data_dir), _runs(spark, data_dir), DIMS)
    return totals.select("seed_set", "metric", "cluster_id", "centroid")


def _trace(spark: SparkSession, runs: list[km.Run]) -> DataFrame:
    rows = [(r.seed_set, r.metric, i, c) for r in runs for i, c in enumerate(r.costs)]
    return spark.createDataFrame(rows, "seed_set string, metric string, iteration int, cost double")


def trained_runs(spark: SparkSession, data_dir: str, iterations: int = ITERATIONS, metrics=km.METRICS) -> list[km.Run]:
    """Both seed sets under the given metrics after ``iterations`` steps."""
    return km.run_kmeans(valid_points(spark, data_dir), _runs(spark, data_dir, metrics), iterations, DIMS)


def _costs(spark: SparkSession, data_dir: str, metric: str, out_dir: str | None, iterations: int) -> DataFrame:
    runs = trained_runs(spark, data_dir, iterations, [metric])
    trace = _trace(spark, runs).select("seed_set", "iteration", "cost")
    out = out_dir or fresh_dir(spark, f"kmeans_costs_{metric.lower()}")
    for r in runs:
        write_lines(trace.filter(F.col("seed_set") == r.seed_set), F.col("cost").cast("string"),
                    f"{out}/{r.seed_set}", [F.col("iteration")], files=1)
    return trace


def kmeans_euclidean_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           iterations: int = ITERATIONS) -> DataFrame:
    """Squared-L2 cost before and after each of 20 steps (``iterations``), per seed set; one file per set."""
    return _costs(spark, data_dir, "L2", out_dir, iterations)


def kmeans_manhattan_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           iterations: int = ITERATIONS) -> DataFrame:
    """L1 cost before and after each of 20 steps (``iterations``), per seed set; one file per set."""
    return _costs(spark, data_dir, "L1", out_dir, iterations)


def kmeans_final_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids left after 20 steps, per seed set and metric."""
    rows = [(r.seed_set, r.metric, j, c) for r in trained_runs(spark, data_dir) for j, c in sorted(r.centroids.items())]
    return spark.createDataFrame(rows, "seed_set string, metric string, cluster_id int, centroid array<double>")


def kmeans_final_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every point under the centroids left after 20 steps."""
    runs = trained_runs(spark, data_dir)
    return km.assign(valid_points(spark, data_dir), runs).select("seed_set", "metric", "point_id", "cluster_id")


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every final cluster and the mean distance of its points to the centroid, per
    seed set and metric (Euclidean for L2, sum of absolute differences for L1)."""
    assigned = km.assign(valid_points(spark, data_dir), trained_runs(spark, data_dir))
    distance = F.when(F.col("metric") == "L2", F.sqrt("cost")).otherwise(F.col("cost"))
    return assigned.groupBy("seed_set", "metric", "cluster_id").agg(
        F.count(F.lit(1)).alias("points"), F.avg(distance).alias("mean_distance"))


def kmeans_random_init_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means with MLlib's randomised k-means|| start instead of stored seeds."""
    points = valid_points(spark, data_dir).withColumn("_vec", array_to_vector("features"))
    model = KMeans(k=RANDOM_INIT_K, seed=RANDOM_INIT_SEED, featuresCol="_vec", predictionCol="cluster_id").fit(points)
    return model.transform(points).select("point_id", F.col("cluster_id").cast("int").alias("cluster_id"))


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, lowest: int = 2, highest: int = 20,
                     seed: int = RANDOM_INIT_SEED) -> DataFrame:
    """The cost of clustering the points into 2 to 20 groups, with the centres, to choose the number of groups."""
    runs = km.cost_by_k(valid_points(spark, data_dir), range(lowest, highest + 1), DIMS, seed)
    rows = [(int(r.seed_set), r.costs[-1], [[float(v) for v in r.centroids[j]] for j in sorted(r.centroids)]) for r in runs]
    return spark.createDataFrame(rows, "k int, cost double, centers array<array<double>>")


# DuckDB statements of the one-step results.

_DISTANCES = f"""
WITH p AS (SELECT point_id, features FROM kmeans_points
           WHERE len(features) = {DIMS}
             AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
s AS (SELECT seed_set, cluster_id, centroid FROM centroid_seeds),
d AS (SELECT s.seed_set, m.metric, p.point_id, s.cluster_id, p.features,
             CASE WHEN m.metric = 'L2'
                  THEN list_sum(list_transform(range(1, {DIMS + 1}), lambda i: (p.features[i] - s.centroid[i]) ** 2))
                  ELSE list_sum(list_transform(range(1, {DIMS + 1}), lambda i: abs(p.features[i] - s.centroid[i])))
             END AS cost
      FROM p CROSS JOIN s CROSS JOIN (VALUES ('L2'), ('L1')) m(metric)),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seed_set, metric, point_id
                                                  ORDER BY cost, cluster_id) AS rn FROM d) WHERE rn = 1)
"""

NEAREST_SEED_ASSIGNMENT_SQL = _DISTANCES + """
SELECT seed_set, metric, point_id, cluster_id,
       CASE WHEN metric = 'L2' THEN sqrt(cost) ELSE cost END AS distance FROM a
"""

SEED_CLUSTERING_COST_SQL = _DISTANCES + """
SELECT seed_set, metric, sum(cost) AS cost FROM a GROUP BY 1, 2
"""

CENTROID_UPDATE_ONCE_SQL = _DISTANCES + f"""
SELECT seed_set, metric, cluster_id, list(v ORDER BY i) AS centroid FROM (
  SELECT seed_set, metric, cluster_id, i, avg(features[i]) AS v
  FROM a CROSS JOIN range(1, {DIMS + 1}) r(i) GROUP BY 1, 2, 3, 4)
GROUP BY 1, 2, 3
"""

LOAD_POINTS_SQL = f"""
SELECT point_id, features FROM kmeans_points
WHERE len(features) = {DIMS} AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""

LOAD_CENTROID_SEEDS_SQL = f"""
SELECT seed_set, cluster_id, centroid FROM centroid_seeds
WHERE seed_set NOT IN (
  SELECT seed_set FROM centroid_seeds
  WHERE len(centroid) <> {DIMS} OR len(list_filter(centroid, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0)
"""
