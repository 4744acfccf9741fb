"""Readers and writers: CSV exports, text sinks, versioned tables, global ranks."""

from __future__ import annotations

import datetime as dt

from compare import rows_of
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank
from quarry.sources import snapshots
from quarry.sources.files import read_csv, write_csv


def test_snapshots_replace_and_idempotent_upsert(spark, tmp_path):
    table = str(tmp_path / "t")
    a = spark.createDataFrame([(1, 10)], "k int, v int")
    b = spark.createDataFrame([(1, 5), (2, 7)], "k int, v int")
    assert rows_of(snapshots.replace(a, table)) == [(1, 10)]

    def add(base, batch):
        return base.unionByName(batch).groupBy("k").agg(F.sum("v").alias("v"))

    snapshots.upsert(b, table, 5, a.limit(0), add)
    snapshots.upsert(b, table, 5, a.limit(0), add)
    assert sorted(rows_of(snapshots.read(spark, table))) == [(1, 15), (2, 7)]
    assert snapshots.versions(spark, table) == [0, 5]
    assert snapshots.latest(spark, table, before=5) == 0


def test_global_rank_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"), (F.col("id") % 3).alias("g"))
    ranked = global_rank(df.repartition(7), [F.col("g").desc(), F.col("x").asc()])
    got = sorted((r.rank, r.g, r.x) for r in ranked.collect())
    expected = sorted(((r.g, r.x) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(g, x) for _, g, x in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 5001))


def test_text_scans_round_trip(spark, sf001, tmp_path):
    from quarry.functions.tokens import tokens
    from quarry.operators import graph as g
    from quarry.sources import text
    from quarry.sources.tables import browse_sessions, centroid_seeds, friend_lists, kmeans_points

    adj = tmp_path / "adjacency"
    friends = friend_lists(spark, sf001)
    line = F.when(F.col("friends").isNull(), F.col("user_id").cast("string")).otherwise(
        F.concat(F.col("user_id").cast("string"), F.lit("\t"), F.col("friends")))
    friends.select(line.alias("value")).write.text(str(adj))
    back = text.adjacency_scan(spark, str(adj))
    assert sorted(rows_of(g.merge_lists(g.parse_lines(back)[0]))) == sorted(
        rows_of(g.merge_lists(g.parse_lines(friends)[0])))

    pts = tmp_path / "points"
    points = kmeans_points(spark, sf001)
    points.select(F.array_join(F.transform("features", lambda x: x.cast("string")), " ").alias("value")) \
        .coalesce(1).write.text(str(pts))
    def key(values):
        return tuple("nan" if v != v else v for v in values)
    vectors = sorted((key(r.features) for r in text.vector_scan(spark, str(pts)).collect()), key=str)
    assert vectors == sorted((key(r.features) for r in points.collect()), key=str)

    seeds = centroid_seeds(spark, sf001).filter("seed_set = 'spread'").orderBy("cluster_id")
    seed_file = tmp_path / "seeds.txt"
    seed_file.write_text("\n".join(" ".join(repr(v) for v in r.centroid) for r in seeds.collect()), encoding="utf-8")
    got = {r.cluster_id: list(r.centroid) for r in text.centroid_scan(spark, str(seed_file)).collect()}
    assert got == {r.cluster_id: list(r.centroid) for r in seeds.collect()}

    bsk = tmp_path / "baskets"
    sessions = browse_sessions(spark, sf001)
    sessions.select(F.col("items").alias("value")).write.text(str(bsk))
    assert sorted(map(tuple, (r[0] for r in text.basket_scan(spark, str(bsk)).select(tokens("items")).collect()))) == \
        sorted(map(tuple, (r[0] for r in sessions.select(tokens("items")).collect())))


def test_adjacency_scan_skips_blank_lines_and_keeps_missing_lists(spark, tmp_path):
    from quarry.operators import graph as g
    from quarry.sources import text
    path = tmp_path / "adjacency.txt"
    path.write_text("1\t2,3\n\n   \n5\t\n6\n7\t 8, 9 ,\n", encoding="utf-8")
    raw = text.adjacency_scan(spark, str(path))
    assert sorted(rows_of(raw), key=str) == sorted([(1, "2,3"), (5, ""), (6, None), (7, " 8, 9 ,")], key=str)
    accepted, _ = g.parse_lines(raw)
    assert dict(rows_of(g.merge_lists(accepted))) == {1: [2, 3], 5: [], 6: [], 7: [8, 9]}


def test_csv_files_stay_short_enough_for_one_task(spark, tmp_path):
    rows = spark.range(0, 250_000, 1, 1).select(F.concat_ws("\n", F.lit("line"), "id").alias("text"))
    write_csv(rows, str(tmp_path / "export"))
    back = read_csv(spark, str(tmp_path / "export"))
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == back.distinct().count() == 250_000 and max(sizes) <= 100_000
