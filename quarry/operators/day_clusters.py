"""Clustering the days of a city-year by their scaled weather.

One city-year has at most 366 days, so a clustering is a small model. A single city-year is
fitted with MLlib's KMeans. Clustering every city-year at once uses one grouped pandas task per
city-year (``applyInPandas``): Spark shuffles the days by (city, year) and each task runs a
seeded k-means++ start and Lloyd steps in numpy on its own few hundred rows.

Both run Lloyd's steps until the assignment stops changing, so every day ends in the cluster
whose centre (the mean of that cluster's days) is nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

MOST_STEPS = 2**31 - 1  # MLlib wants a number; the fit ends when no centre moves


def mllib_day_clusters(days: DataFrame, k: int = 5, seed: int = 1337, features: str = "features",
                       order: str = "day_of_year") -> DataFrame:
    """Add ``cluster_id`` with MLlib KMeans (k-means|| start from ``seed``).

    The days are put in one ordered partition first: k-means|| samples per partition, so a
    fixed layout is what makes the seed reproduce the same labels. Tolerance 0 makes the fit
    stop only once no centre moves, i.e. at a fixed point of Lloyd's steps.
    """
    ordered = days.repartition(1).sortWithinPartitions(order).withColumn("_vec", array_to_vector(features))
    model = KMeans(k=k, seed=seed, featuresCol="_vec", predictionCol="cluster_id", maxIter=MOST_STEPS,
                   tol=0.0).fit(ordered)
    return model.transform(ordered).drop("_vec").withColumn("cluster_id", F.col("cluster_id").cast("int"))


def cluster_means(labelled: DataFrame, groups: Sequence[str] = (), features: str = "features",
                  dims: int = 5) -> DataFrame:
    """Centre of each cluster: the per-dimension mean of its days' features."""
    groups = list(groups)
    means = [F.avg(F.col(features)[i]).alias(f"_m{i}") for i in range(dims)]
    return (labelled.groupBy(*groups, "cluster_id").agg(*means)
            .select(*groups, "cluster_id", F.array(*[F.col(f"_m{i}") for i in range(dims)]).alias("center")))


def _lloyd(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Seeded k-means++ start, then Lloyd steps until the labels repeat."""
    n = len(x)
    rng = np.random.default_rng(seed)
    centres = [x[rng.integers(n)]]
    d2 = ((x - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, min(k, n)):
        total = d2.sum()
        if total <= 0:
            break
        pick = rng.choice(n, p=d2 / total)
        centres.append(x[pick])
        d2 = np.minimum(d2, ((x - x[pick]) ** 2).sum(axis=1))
    c = np.array(centres)
    labels = None
    while True:
        new = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            return labels
        labels = new
        c = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(len(c))])


def grouped_day_clusters(days: DataFrame, groups: Sequence[str], k: int = 5, seed: int = 1337,
                         features: str = "features", order: str = "day_of_year") -> DataFrame:
    """(groups..., day_of_year, cluster_id) for every group, clustered independently."""
    ship_package(days.sparkSession)
    groups = list(groups)
    schema_fields = [days.schema[g] for g in groups] + [days.schema[order]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema_fields) + ", cluster_id int"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = np.array(pdf[features].tolist(), dtype=float)
        out = pdf[groups + [order]].copy()
        out["cluster_id"] = _lloyd(x, k, seed).astype("int32") if len(x) else np.array([], dtype="int32")
        return out

    return days.select(*groups, order, features).groupBy(*groups).applyInPandas(fit, schema)
