"""Raw text files loaded into tables, and jobs run on these tables."""

from __future__ import annotations

from compare import rows_of

from quarry.plans import baskets, friends, points
from quarry.plans.lines import load_line_files


def test_jobs_run_on_loaded_files(spark, tmp_path):
    # Made-up lines for the test, some of them broken on purpose.
    (tmp_path / "friends.txt").write_text("1\t2, 3,\n2\t1,4,10\n3\t1,4\n4\t2,3\n10\t2\n5\n\n6\t7,x\n1\t2, 3,\n", encoding="utf-8")
    (tmp_path / "points.txt").write_text("0 0\n0 2\n9 9\n9 7.0e0\n1\n1 2 3\n1 NaN\n1 1e999\n1 null\n\n", encoding="utf-8")
    (tmp_path / "baskets.txt").write_text("a b \na  b\tc\n\nb c\n", encoding="utf-8")
    out = str(tmp_path / "tables")
    got = load_line_files(spark, *(str(tmp_path / f"{n}.txt") for n in ("friends", "points", "baskets")), out, dims=2)
    assert sorted(rows_of(got)) == [("baskets", 4, 4, 0), ("friends", 9, 7, 2), ("points", 10, 4, 6)]
    reasons = sorted((r.file, r.line, r.reason) for r in spark.read.parquet(f"{out}/rejected").collect())
    assert reasons[:3] == [("friends", "", "user id is no integer"), ("friends", "6\t7,x", "friend id is no integer"),
                           ("points", "", "0 values instead of 2")]
    assert dict(rows_of(friends.recommend_friends(spark, out, n=1))) == {1: [4], 2: [3], 3: [2], 4: [1], 10: [1], 5: []}
    assert sorted(rows_of(friends.recommendations_for_users(spark, out, [4, 10]))) == [(4, [1, 10]), (10, [1, 4])]
    assert sorted(rows_of(baskets.frequent_pairs(spark, out, min_count=2))) == [("a", "b", 2), ("b", "c", 2)]
    assert len(rows_of(baskets.recommend_items_for_sessions(spark, out, min_count=2))) == 4
    runs = points.km.cost_by_k(points.kmeans_points(spark, out), [2], 2)
    assert runs[0].costs[-1] == 4.0
