"""Seeded k-means against DuckDB (one step), a numpy brute force (20 steps) and hand cases."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from compare import assert_same_rows, oracle, rows_of

from quarry.operators import kmeans as km
from quarry.plans import points as pt

CASES = [
    (pt.load_points, pt.LOAD_POINTS_SQL),
    (pt.load_centroid_seeds, pt.LOAD_CENTROID_SEEDS_SQL),
    (pt.nearest_seed_assignment, pt.NEAREST_SEED_ASSIGNMENT_SQL),
    (pt.seed_clustering_cost, pt.SEED_CLUSTERING_COST_SQL),
    (pt.centroid_update_once, pt.CENTROID_UPDATE_ONCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


def brute_force(points, seeds, metric, iterations):
    """Plain numpy Lloyd steps with dropping of empty clusters, for comparison."""
    x = np.array(points, dtype=float)
    cents = {j: np.array(c, dtype=float) for j, c in seeds.items()}
    costs = []
    for it in range(iterations + 1):
        ids = sorted(cents)
        c = np.array([cents[j] for j in ids])
        if metric == "L2":
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        else:
            d = np.abs(x[:, None, :] - c[None, :, :]).sum(axis=2)
        pick = d.argmin(axis=1)
        costs.append(float(d[np.arange(len(x)), pick].sum()))
        if it < iterations:
            cents = {ids[j]: x[pick == j].mean(axis=0) for j in range(len(ids)) if (pick == j).any()}
    return costs, cents


def _run(spark, points, seeds, metric, iterations):
    dims = len(points[0])
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)],
                               "point_id bigint, features array<double>")
    run = km.Run("s", metric, {j: [float(v) for v in c] for j, c in seeds.items()})
    [done] = km.run_kmeans(df, [run], iterations, dims)
    return done


@pytest.mark.parametrize("points,seeds,l2,l1", [
    ([(0, 0), (0, 2), (10, 0), (10, 2)], {0: (0, 0), 1: (10, 0)}, [8, 4], [4, 4]),
    ([(0,), (0,), (9,)], {0: (0,)}, [81, 54], [9, 12]),
    ([(1,)], {0: (0,), 1: (2,)}, [1, 0], [1, 0]),
])
def test_hand_worked_traces(spark, points, seeds, l2, l1):
    assert _run(spark, points, seeds, "L2", 1).costs == l2
    assert _run(spark, points, seeds, "L1", 1).costs == l1


def test_empty_cluster_dropped_and_ids_kept(spark):
    done = _run(spark, [(1,)], {0: (0,), 1: (2,)}, "L2", 1)
    assert done.centroids == {0: [1.0]}


def test_twenty_steps_match_brute_force(spark, sf001):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(sf001, "kmeans_points.parquet")).to_pylist()
    points = [r["features"] for r in table
              if len(r["features"]) == 58 and all(v is not None and np.isfinite(v) for v in r["features"])]
    seeds_rows = pq.read_table(os.path.join(sf001, "centroid_seeds.parquet")).to_pylist()
    seeds = {r["cluster_id"]: r["centroid"] for r in seeds_rows if r["seed_set"] == "spread"}
    for metric in ("L2", "L1"):
        done = _run(spark, points, seeds, metric, 20)
        costs, cents = brute_force(points, seeds, metric, 20)
        assert len(done.costs) == 21
        assert done.costs == pytest.approx(costs, rel=1e-9)
        assert sorted(done.centroids) == sorted(cents)
        for j, c in cents.items():
            assert done.centroids[j] == pytest.approx(list(c), rel=1e-9, abs=1e-9)
        if metric == "L2":
            assert all(b <= a * (1 + 1e-12) for a, b in zip(done.costs, done.costs[1:]))


def test_cost_queries_and_files(spark, sf001, tmp_path):
    out = str(tmp_path / "costs")
    trace = pt.kmeans_euclidean_costs(spark, sf001, out)
    rows = rows_of(trace)
    assert sorted({r[0] for r in rows}) == ["random", "spread"]
    for seed_set in ("random", "spread"):
        expected = [c for _, c in sorted((r[1], r[2]) for r in rows if r[0] == seed_set)]
        assert len(expected) == 21
        folder = os.path.join(out, seed_set)
        lines = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    lines.extend(fh.read().split())
        assert [float(v) for v in lines] == pytest.approx(expected, rel=1e-12)
    first = dict((r[0], r[2]) for r in rows if r[1] == 0)
    cost0 = dict((r[0], r[2]) for r in rows_of(pt.seed_clustering_cost(spark, sf001)) if r[1] == "L2")
    assert sorted(first) == sorted(cost0)
    for k, v in first.items():
        assert v == pytest.approx(cost0[k], rel=1e-12)


def test_final_assignments_use_final_centroids(spark, sf001):
    cents = rows_of(pt.kmeans_final_centroids(spark, sf001))
    assigned = rows_of(pt.kmeans_final_assignments(spark, sf001))
    points = {r[0]: np.array(r[1]) for r in rows_of(pt.valid_points(spark, sf001))}
    assert len(assigned) == 4 * len(points)
    by_run = {}
    for s, m, j, c in cents:
        by_run.setdefault((s, m), {})[j] = np.array(c)
    for s, m, pid, j in assigned:
        x = points[pid]
        d = {k: (((x - c) ** 2).sum() if m == "L2" else np.abs(x - c).sum()) for k, c in by_run[(s, m)].items()}
        assert d[j] <= min(d.values()) + 1e-9


def test_random_init_labels_every_point(spark, sf001):
    got = pt.kmeans_random_init_points(spark, sf001)
    assert got.count() == pt.valid_points(spark, sf001).count()
    assert {r[0] for r in got.select("cluster_id").distinct().collect()} <= set(range(pt.RANDOM_INIT_K))
    again = pt.kmeans_random_init_points(spark, sf001)
    assert sorted(rows_of(got)) == sorted(rows_of(again))


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0])],
                               "point_id bigint, features array<double>")
    ok, bad = km.validate_points(df, 2)
    assert [r.point_id for r in ok.collect()] == [1]
    assert sorted((r.point_id, r.reason) for r in bad.collect()) == [
        (2, "length"), (3, "non-finite value"), (4, "non-finite value")]


def test_cluster_sizes_agree_with_assignments(spark, sf001):
    sizes = rows_of(pt.kmeans_cluster_sizes(spark, sf001))
    assigned = rows_of(pt.kmeans_final_assignments(spark, sf001))
    counts = {}
    for s, m, _, j in assigned:
        counts[(s, m, j)] = counts.get((s, m, j), 0) + 1
    assert {(s, m, j): n for s, m, j, n, _ in sizes} == counts
    assert all(d >= 0 for *_, d in sizes)


@pytest.mark.parametrize("metric", ["L2", "L1"])
def test_cost_traces_equal_plain_steps(spark, sf001, tmp_path, metric):
    job = pt.kmeans_euclidean_costs if metric == "L2" else pt.kmeans_manhattan_costs
    got = {(r.seed_set, r.iteration): r.cost for r in job(spark, sf001, str(tmp_path / "costs"), iterations=4).collect()}
    x = np.array([r.features for r in pt.valid_points(spark, sf001).collect()])
    seeds = spark.read.parquet(f"{sf001}/centroid_seeds.parquet").orderBy("cluster_id").collect()
    for name in ("random", "spread"):
        centres = np.array([r.centroid for r in seeds if r.seed_set == name])
        for i in range(5):
            gaps = x[:, None, :] - centres[None]
            far = (gaps**2).sum(2) if metric == "L2" else np.abs(gaps).sum(2)
            assert got.pop((name, i)) == pytest.approx(far.min(1).sum(), rel=1e-9)
            near = far.argmin(1)
            centres = np.array([x[near == j].mean(0) for j in range(len(centres)) if (near == j).any()])
        assert len(list((tmp_path / "costs" / name).glob("part-*"))) == 1
    assert not got


def test_costs_of_all_k_belong_to_their_centres(spark, sf001):
    x = np.array([r[0] for r in pt.valid_points(spark, sf001).select("features").collect()])
    rows = pt.kmeans_cost_by_k(spark, sf001).collect()
    assert [r["k"] for r in rows] == list(range(2, 21))
    for r in rows:
        c = np.array(r["centers"])
        assert c.shape == (r["k"], pt.DIMS)
        away = ((x[:, None] - c) ** 2).sum(axis=2)
        own = away.argmin(axis=1)
        assert np.isclose(away.min(axis=1).sum(), r["cost"])
        moved = np.array([x[own == j].mean(axis=0) if (own == j).any() else c[j] for j in range(len(c))])
        assert ((x[:, None] - moved) ** 2).sum(axis=2).min(axis=1).sum() >= 0.9 * r["cost"]
        plain = km.weighted_start(x, np.ones(len(x)), r["k"], 3, np.random.default_rng(0))
        assert r["cost"] <= 1.5 * ((x[:, None] - plain) ** 2).sum(axis=2).min(axis=1).sum()


def test_cost_by_k_with_few_distinct_points(spark):
    few = spark.createDataFrame([([0.0, 1.0],)] * 5 + [([4.0, 1.0],)] * 2, "features array<double>")
    runs = km.cost_by_k(few, [2, 3], 2)
    assert [(len(r.centroids), r.costs[-1]) for r in runs] == [(2, 0.0)] * 2
    assert km.cost_by_k(few.limit(0), [2, 3], 2) == []


@pytest.mark.parametrize("metric", ["L2", "L1"])
def test_distances_take_little_room_whatever_the_number_of_points(metric):
    rng = np.random.default_rng(3)
    x, c = rng.normal(size=(10_000, 58)), rng.normal(size=(200, 58))
    tracemalloc.start()
    got = km._distances(x, c, metric)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    diff = x[::500, None] - c[None]
    assert (got[::500] == ((diff * diff) if metric == "L2" else abs(diff)).sum(axis=2)).all()
    assert peak < 2 * got.nbytes + (16 << 20)
