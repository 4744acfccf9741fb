"""Itemsets, rules and co-purchases against DuckDB and hand-worked baskets."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from compare import assert_same_rows, oracle, rows_of

from quarry.functions.combos import sorted_pairs, sorted_triples
from quarry.functions.tokens import token_set, tokens
from quarry.operators import itemsets as its
from quarry.plans import baskets as bk

CASES = [
    (bk.parse_baskets, bk.PARSE_BASKETS_SQL),
    (bk.frequent_items, bk.FREQUENT_ITEMS_SQL),
    (bk.frequent_pairs, bk.FREQUENT_PAIRS_SQL),
    (bk.frequent_triples, bk.FREQUENT_TRIPLES_SQL),
    (bk.pair_rules, bk.PAIR_RULES_SQL),
    (bk.triple_rules, bk.TRIPLE_RULES_SQL),
    (bk.item_copurchase_recommendations, bk.ITEM_COPURCHASE_RECOMMENDATIONS_SQL),
    (bk.recommend_items_for_sessions, bk.RECOMMEND_ITEMS_FOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


def test_association_rules_and_files(spark, sf001, tmp_path):
    out = str(tmp_path / "rules")
    got = bk.association_rules(spark, sf001, out)
    assert_same_rows(rows_of(got), oracle(sf001, bk.ASSOCIATION_RULES_SQL))
    pairs = sorted(rows_of(got.filter("size = 2").select("rank", "antecedent", "consequent", "confidence")))
    lines = _read_folder(os.path.join(out, "pair_rules"))
    assert len(lines) == len(pairs)
    for line, (_, ante, cons, conf) in zip(lines, pairs):
        a, b, c = line.split(" ")
        assert (a, b) == (ante[0], f"[{cons}]")
        assert float(c) == pytest.approx(conf)
    triples = sorted(rows_of(got.filter("size = 3").select("rank", "antecedent", "consequent")))
    tlines = _read_folder(os.path.join(out, "triple_rules"))
    assert [line.split(" ")[:3] for line in tlines] == [[a[0], a[1], f"[{c}]"] for _, a, c in triples]


def _read_folder(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    return lines


def test_itemsets_any_size_agree_with_levels(spark, sf001):
    anysize = bk.frequent_itemsets_any_size(spark, sf001)
    rows = rows_of(anysize)
    sets = {tuple(r[0]) for r in rows}
    for items, size, _ in rows:
        assert size == len(items) and list(items) == sorted(items)
        for drop in range(len(items)):
            sub = tuple(items[:drop] + items[drop + 1:])
            assert not sub or sub in sets
    singles = {(r[0][0], r[2]) for r in rows if r[1] == 1}
    assert singles == set(rows_of(bk.frequent_items(spark, sf001)))
    pairs = {(r[0][0], r[0][1], r[2]) for r in rows if r[1] == 2}
    assert pairs == set(rows_of(bk.frequent_pairs(spark, sf001)))
    triples = {(r[0][0], r[0][1], r[0][2], r[2]) for r in rows if r[1] == 3}
    assert triples == set(rows_of(bk.frequent_triples(spark, sf001)))


@pytest.fixture
def small_baskets(spark):
    lines = ["a b c ", "a  b\tc", "a b b", "a c", "d", "", "   "]
    return spark.createDataFrame([(line,) for line in lines], "items string").select(
        token_set("items").alias("basket"))


def test_hand_worked_levels_and_rules(small_baskets):
    items = its.frequent_items(small_baskets, 2)
    assert set(rows_of(items)) == {("a", 4), ("b", 3), ("c", 3)}
    pairs = its.frequent_pairs(small_baskets, 2, items)
    assert set(rows_of(pairs)) == {("a", "b", 3), ("a", "c", 3), ("b", "c", 2)}
    triples = its.frequent_triples(small_baskets, 2, pairs)
    assert rows_of(triples) == [("a", "b", "c", 2)]
    rules = rows_of(its.pair_rules(items, pairs).orderBy("rank"))
    assert [(r[0], r[1], round(r[2], 6), r[3]) for r in rules] == [
        ("b", "a", 1.0, 1), ("c", "a", 1.0, 2), ("a", "b", 0.75, 3), ("a", "c", 0.75, 4),
        ("b", "c", round(2 / 3, 6), 5), ("c", "b", round(2 / 3, 6), 6)]
    trules = rows_of(its.triple_rules(pairs, triples).orderBy("rank"))
    assert [(r[0], r[1], r[2], round(r[3], 6), r[4]) for r in trules] == [
        ("b", "c", "a", 1.0, 1), ("a", "b", "c", round(2 / 3, 6), 2), ("a", "c", "b", round(2 / 3, 6), 3)]


def test_tokens_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("X1  y2\tX1 ",), ("",), (" \t ",)], "items string")
    assert [r[0] for r in df.select(tokens("items")).collect()] == [["X1", "y2", "X1"], [], []]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 7, 11])
@pytest.mark.parametrize("block", [2, 3, 256])
def test_pairs_and_triples_brute_force(spark, n, block):
    xs = list(range(n))
    df = spark.createDataFrame([(1, xs)], "k int, xs array<int>")
    pairs = sorted((r.a, r.b) for r in sorted_pairs(df, "xs", keep=["k"], block=block).collect())
    assert pairs == [(a, b) for a in xs for b in xs if a < b]
    triples = sorted((r.a, r.b, r.c) for r in sorted_triples(df, "xs", keep=["k"], spread_over=block).collect())
    assert triples == [(a, b, c) for a in xs for b in xs for c in xs if a < b < c]


def test_top_partners_tie_break(spark):
    pairs = spark.createDataFrame([("a", "b", 2), ("a", "c", 2), ("a", "d", 5), ("b", "c", 1)],
                                  "item_a string, item_b string, together long")
    got = dict(rows_of(its.top_partners(pairs, 2)))
    assert got == {"a": ["d", "b"], "b": ["a", "c"], "c": ["a", "b"], "d": ["a"]}


def test_frequent_triples_equal_counts_of_all_triples(spark, sf001):
    b = bk.baskets(spark, sf001)
    everything = sorted_triples(b, "basket", a="item_a", b="item_b", c="item_c").groupBy("item_a", "item_b", "item_c").count()
    expected = sorted(rows_of(everything.where("count >= 59")))
    assert expected and sorted(rows_of(its.frequent_triples(b, 59, its.frequent_pairs(b, 59)))) == expected


def test_itemsets_of_repeated_baskets_equal_brute_force(spark):
    pick = random.Random(7)
    kinds = [(sorted(pick.sample("ABCDEFGHIJ", pick.randint(0, 6))), pick.randint(1, 70)) for _ in range(25)]
    counts = Counter()
    for basket, copies in kinds:
        for size in range(1, len(basket) + 1):
            for items in combinations(basket, size):
                counts[items] += copies
    df = spark.createDataFrame([(basket,) for basket, copies in kinds for _ in range(copies)], "basket array<string>")
    expected = {items: n for items, n in counts.items() if n >= 40}
    assert max(map(len, expected)) > 3
    got = rows_of(its.frequent_itemsets(df, 40))
    assert len(got) == len(expected) and {tuple(items): n for items, _, n in got} == expected
    one_kind = pa.table({"first": pa.array([1, 1], pa.int32()), "rest": pa.array([[2, 3], [3]], pa.list_(pa.int32())), "copies": [10**9, 7]})
    assert its.itemsets_of_first(one_kind, 9, 2, None).to_pylist() == [
        {"codes": [1, 2], "freq": 10**9}, {"codes": [1, 3], "freq": 10**9 + 7}, {"codes": [1, 2, 3], "freq": 10**9}]
