"""Friend graph jobs against DuckDB and hand-worked adjacency lists."""

from __future__ import annotations

import os
import re

import pytest
from compare import assert_same_rows, oracle, rows_of
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.plans import friends as fr

CASES = [
    (fr.parse_friend_lists, fr.PARSE_FRIEND_LISTS_SQL),
    (fr.friend_edges, fr.FRIEND_EDGES_SQL),
    (fr.mutual_friend_counts, fr.MUTUAL_FRIEND_COUNTS_SQL),
    (fr.friend_candidates, fr.FRIEND_CANDIDATES_SQL),
    (fr.recommend_friends, fr.RECOMMEND_FRIENDS_SQL),
    (fr.recommendations_for_users, fr.RECOMMENDATIONS_FOR_USERS_SQL),
    (fr.write_friend_recommendations, fr.WRITE_FRIEND_RECOMMENDATIONS_SQL),
    (fr.friend_recommendations_with_scores, fr.FRIEND_RECOMMENDATIONS_WITH_SCORES_SQL),
    (fr.evaluate_friend_recommendations, fr.EVALUATE_FRIEND_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


def _parsed(spark, rows):
    raw = spark.createDataFrame(rows, "user_id bigint, friends string")
    return g.parse_lines(raw)


def _recommend(spark, rows, n=10):
    accepted, _ = _parsed(spark, rows)
    return dict(rows_of(g.recommend(accepted, n)))


def test_ranking_case(spark):
    rows = [(1, "2,3"), (2, "1,4,10"), (3, "1,4"), (4, "2,3"), (10, "2")]
    assert _recommend(spark, rows) == {1: [4, 10], 2: [3], 3: [2], 4: [1, 10], 10: [1, 4]}


def test_already_friends_and_isolated(spark):
    rows = [(7, "8,9"), (8, "7,9"), (9, "7,8"), (5, ""), (6, None)]
    assert _recommend(spark, rows) == {7: [], 8: [], 9: [], 5: [], 6: []}


def test_list_only_users_and_tie_break(spark):
    assert _recommend(spark, [(1, "2,9,10")]) == {1: [], 2: [9, 10], 9: [2, 10], 10: [2, 9]}


def test_repeated_and_own_ids_and_dirt(spark):
    assert _recommend(spark, [(1, "2,2")]) == {1: []}
    accepted, quarantined = _parsed(spark, [(1, " 2, 3,,1,"), (1, "4"), (2, "x,3"), (3, "1 ")])
    assert dict(rows_of(g.merge_lists(accepted))) == {1: [2, 3, 4], 3: [1]}
    assert [(r.user_id, r.raw) for r in quarantined.collect()] == [(2, "x,3")]


def test_top_n_cut(spark):
    rows = [(1, "2,3,4,5")]
    assert _recommend(spark, rows, n=2) == {1: [], 2: [3, 4], 3: [2, 4], 4: [2, 3], 5: [2, 3]}


def test_recommend_for_matches_full(spark, sf001):
    accepted = fr.accepted_lines(spark, sf001)
    users = spark.createDataFrame([(u,) for u in [1000, 1007, 5, 123456789]], "user_id bigint")
    full = dict(rows_of(g.recommend(accepted, 10).join(users, "user_id", "left_semi")))
    assert dict(rows_of(g.recommend_for(accepted, users, 10))) == full


def test_no_self_or_friend_recommended(spark, sf001):
    accepted = fr.accepted_lines(spark, sf001)
    recs = g.recommend(accepted, 10)
    edges = g.friend_edges(g.links(accepted))
    bad = (recs.select("user_id", F.explode("recommendations").alias("c"))
           .select(F.least("user_id", "c").alias("a"), F.greatest("user_id", "c").alias("b"))
           .join(edges, ["a", "b"], "left_semi"))
    assert bad.count() == 0
    assert recs.filter(F.array_contains("recommendations", F.col("user_id"))).count() == 0


@pytest.mark.parametrize("block", [2, 3, 5, 256])
def test_grouped_pairs_brute_force(spark, block):
    from quarry.functions.combos import grouped_pairs
    groups = {1: list(range(0, 23, 2)), 2: [5], 3: [], 4: [7, 3, 9, 3]}
    rows = [(k, x) for k, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "k int, x int")
    got = sorted((r.k, r.a, r.b) for r in grouped_pairs(df, "k", "x", block).collect())
    expected = sorted((k, a, b) for k, xs in groups.items() for a in set(xs) for b in set(xs) if a < b)
    assert got == expected


def test_mutual_counts_with_small_blocks_match(spark, sf001):
    link_rows = g.links(fr.accepted_lines(spark, sf001))
    assert sorted(rows_of(g.mutual_counts(link_rows, block=16))) == sorted(rows_of(g.mutual_counts(link_rows)))


def test_lines_written_in_user_order(spark, sf001, tmp_path):
    out = str(tmp_path / "recs")
    lines = fr.write_friend_recommendations(spark, sf001, out)
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                written.extend(fh.read().split("\n")[:-1])
    expected = [line for _, line in sorted(rows_of(lines))]
    assert written == expected
    assert all("\t" in w for w in written)


def test_hub_list_spanning_several_sub_lists(spark):
    import itertools
    from collections import Counter
    # Made-up graph for the test: one hub listing 600 users, plus a user spread over many lines.
    lines = [(1, ",".join(str(i) for i in range(100, 700)))]
    lines += [(2, ",".join(str(i) for i in range(k, k + 5))) for k in range(100, 400, 5)]
    lines += [(3, "100,101"), (4, "")]
    accepted, _ = g.parse_lines(spark.createDataFrame(lines, "user_id bigint, friends string"))
    got = dict(((a, b), n) for a, b, n in rows_of(g.mutual_counts(g.links(accepted))))
    lists = {}
    for u, text in lines:
        lists.setdefault(u, set()).update(int(x) for x in text.split(",") if x)
    expected = Counter(p for fs in lists.values() for p in itertools.combinations(sorted(fs), 2))
    assert got == dict(expected)


def test_recommendations_are_written_in_user_order(spark, odd_dir, tmp_path):
    out = str(tmp_path / "lines")
    got = {r["user_id"]: r["recommendations"] for r in fr.recommend_friends(spark, odd_dir, out).collect()}
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in files for line in open(os.path.join(out, f), encoding="utf-8")]
    assert lines == [f"{u}\t{','.join(map(str, got[u]))}" for u in sorted(got)]


def test_recommendations_for_users_come_by_id(spark, sf001):
    users = [r["user_id"] for r in fr.recommendations_for_users(spark, sf001).collect()]
    assert users == sorted(users) and users


def test_counted_pairs_are_not_shuffled(spark):
    links = spark.createDataFrame([(u, f) for u in range(6) for f in range(10, 15)], "user_id long, friend long")
    friends = spark.createDataFrame([(10, 11)], "a long, b long")
    found = g.candidates(g.mutual_counts(links), friends)
    assert sorted(rows_of(found)) == sorted((a, b, 6) for a in range(10, 15) for b in range(10, 15) if a != b and {a, b} != {10, 11})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a#" in plan and not re.search(r"hashpartitioning\(a#\w+, b#", plan)


# Made-up circles of twelve who share two friends, and lists that take one of each circle.
CIRCLES = [[100 * c + i for i in range(12)] for c in range(1, 6)]
CIRCLE_LISTS = [(u, ",".join(map(str, xs))) for u, xs in enumerate(
    [circle for circle in CIRCLES for _ in range(2)] + [list(mixed) for mixed in zip(*CIRCLES)])]


@pytest.fixture
def ranked(monkeypatch):
    """How many candidates each ranking was given."""
    seen = []
    for name in ("top_candidates", "top_candidates_scored"):
        def spy(scored, n, rank=getattr(g, name)):
            seen.append(scored.count())
            return rank(scored, n)
        monkeypatch.setattr(g, name, spy)
    return seen


def test_candidates_sharing_one_friend_are_ranked_only_where_needed(spark, ranked):
    expected = {x: [y for y in circle if y != x][:10] for circle in CIRCLES for x in circle}
    assert _recommend(spark, CIRCLE_LISTS) == expected | {u: [] for u, _ in CIRCLE_LISTS}
    assert sum(ranked) == 5 * 12 * 11


@pytest.mark.parametrize("query,more,rows", [
    (fr.friend_recommendations_with_scores, {}, 60),
    (fr.write_friend_recommendations, {}, 60 + len(CIRCLE_LISTS)),
    (fr.evaluate_friend_recommendations, {"hidden": 10**6}, 10),
], ids=lambda x: getattr(x, "__name__", ""))
def test_queries_rank_only_close_candidates(spark, tmp_path, ranked, query, more, rows):
    spark.createDataFrame(CIRCLE_LISTS, "user_id bigint, friends string").write.parquet(str(tmp_path / "friend_lists.parquet"))
    assert query(spark, str(tmp_path), **more).count() == rows
    assert sum(ranked) == 5 * 12 * 11


def test_only_users_short_of_candidates_are_ranked_again(spark, ranked):
    # Made-up list for the test: 999 shares a single friend, and only with 100, who has enough candidates.
    got = _recommend(spark, [*CIRCLE_LISTS, (50, "100,999")])
    assert got[999] == [100] and got[100] == list(range(101, 111))
    assert sum(ranked) == 5 * 12 * 11 + 1


def test_quality_stores_each_link_once_and_counts_lists_once(spark, monkeypatch):
    stored, counted = [], []

    def spy(name, seen):
        def call(df, *args, real=getattr(g, name), **kwargs):
            seen.append((df.count(), *args))
            return real(df, *args, **kwargs)
        monkeypatch.setattr(g, name, call)

    spy("stored_frame", stored)
    spy("split_frame", stored)
    spy("group_sizes", counted)
    links = g.links(g.parse_lines(spark.createDataFrame(CIRCLE_LISTS, "user_id bigint, friends string"))[0])
    assert g.recommendation_quality(links, 10, 10**6).count() == 10
    assert sum(n for n, name, *_ in stored if name == "links") == links.count()
    assert [n for n, _ in counted if n] == [links.count()]


@pytest.mark.parametrize("lines", [[], [(1, None), (1, ""), (2, "x"), (3, "3")], [(1, "2,2,12"), (1, "2,12"), (9, "1"), (9, None)]])
def test_quality_of_empty_and_odd_lists(spark, tmp_path, lines):
    # Made-up lists for the test: without ids, with unreadable or own ids, and with repeats.
    spark.createDataFrame(lines, "user_id bigint, friends string").write.parquet(str(tmp_path / "friend_lists.parquet"))
    got = fr.evaluate_friend_recommendations(spark, str(tmp_path))
    hidden = any(u == 9 for u, _ in lines)
    made = 2 if hidden else 0  # 2 and 12 share 1
    assert sorted(rows_of(got)) == [(n, made, 0, 0.0 if made else None, 0.0 if hidden else None) for n in range(1, 11)]


@pytest.mark.parametrize("ids,width", [
    ([3, 70, 65535], 2), ([5, 256, 70000, 2**24 - 1], 3), ([0, 2**32 - 1], 4), ([1, 2**39], 5), ([-(2**63), -1, 0, 2**63 - 1], 8)])
def test_ids_are_shuffled_in_the_bytes_they_need(spark, monkeypatch, ids, width):
    dealt = []

    def spy(pairs, tasks=None, deal=g.by_first):
        dealt.append(pairs)
        return deal(pairs, tasks)

    monkeypatch.setattr(g, "by_first", spy)
    links = spark.createDataFrame([(u, x) for u in (7, 8) for x in ids], "user_id long, friend long")
    assert sorted(rows_of(g.mutual_counts(links))) == [(a, b, 2) for i, a in enumerate(ids) for b in ids[i + 1:]]
    sizes = [len(r["ids"]) for r in dealt[0].collect()]
    assert max(sizes) == width * (len(ids) - 1)


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    links = spark.createDataFrame([(u, f) for u in range(6) for f in range(10, 15)], "user_id long, friend long")
    few = g.pair_tasks(links)
    monkeypatch.setattr(g, "_PAIRS_TOGETHER", 2)
    assert g.pair_tasks(links) == 30 > few
    assert sorted(rows_of(g.scored_candidates(links))) == sorted((a, b, 6) for a in range(10, 15) for b in range(10, 15) if a != b)


# Made-up lists for the test: a long one, one spread over many lines, repeats, own ids, and lists without friends.
MIXED_LISTS = [(1, ",".join(map(str, range(10, 22)))), *((2, f"{i},{i + 1}") for i in range(10, 20)), *[(3, "11,12")] * 4,
               (4, "4,10, 13,13"), (5, "12"), (6, "6"), (7, ""), (8, None), (9, "10,x"), (10, "11"), (None, "10,11,12")]


@pytest.mark.parametrize("block", [3, 8, 256])
def test_short_lists_hold_every_link_once(spark, block):
    accepted, _ = g.parse_lines(spark.createDataFrame(MIXED_LISTS, "user_id bigint, friends string"))
    lists = g.short_lists(accepted, block).collect()
    assert sorted((r["user_id"], x) for r in lists for x in r["_xs"]) == sorted(rows_of(g.links(accepted)))
    assert all(r["_xs"] == sorted(r["_xs"]) for r in lists)


def test_candidates_shuffle_only_long_lists_friend_by_friend(spark, tmp_path, monkeypatch):
    lines = [*MIXED_LISTS, (50, ",".join(map(str, range(100, 400))))]
    spark.createDataFrame(lines, "user_id bigint, friends string").write.parquet(str(tmp_path / "friend_lists.parquet"))
    link_rows = g.links(fr.accepted_lines(spark, str(tmp_path)))
    expected = sorted(rows_of(g.scored_candidates(link_rows)))
    one_by_one = []

    def spy(accepted, real=g.links):
        one_by_one.extend(r["user_id"] for r in accepted.collect())
        return real(accepted)

    monkeypatch.setattr(g, "links", spy)
    assert sorted(rows_of(fr.friend_candidates(spark, str(tmp_path)))) == expected
    assert one_by_one == [50]
