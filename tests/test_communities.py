"""Communities against the best division of small graphs, and rules against plain matching."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from quarry.operators.communities import communities
from quarry.operators.itemsets import apply_rules
from quarry.plans.friends import friend_communities, friend_edges, parse_friend_lists


def modularity(edges, group) -> float:
    inside = sum(group[a] == group[b] for a, b in edges) / len(edges)
    degrees = defaultdict(int)
    for edge in edges:
        for x in edge:
            degrees[group[x]] += 1
    return inside - sum((d / 2 / len(edges)) ** 2 for d in degrees.values())


def divisions(nodes):
    """Every way to divide ``nodes`` into groups."""
    if not nodes:
        yield {}
        return
    for rest in divisions(nodes[1:]):
        for g in range(len(set(rest.values())) + 1):
            yield rest | {nodes[0]: g}


def connected(nodes, edges) -> bool:
    reached, todo = set(), [next(iter(nodes))]
    while todo:
        x = todo.pop()
        if x not in reached:
            reached.add(x)
            todo += [b if a == x else a for a, b in edges if x in (a, b) and a in nodes and b in nodes]
    return reached == set(nodes)


def check(edges, group):
    members = defaultdict(set)
    for x, g in group.items():
        members[g].add(x)
    assert all(g == min(m) and connected(m, edges) for g, m in members.items())


SMALL = [
    [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)],  # two triangles and a bridge
    [(1, 2), (3, 4), (5, 6), (6, 7), (5, 7)],  # three pieces
    [*combinations([1, 2, 3, 4], 2), *combinations([5, 6, 7, 8], 2), (1, 5), (2, 6)],
    [(i, i + 1) for i in range(1, 8)],  # a chain
]


@pytest.mark.parametrize("edges", SMALL)
def test_small_graphs_are_divided_almost_at_best(spark, edges):
    group = dict(map(tuple, communities(spark.createDataFrame(edges, "a long, b long")).collect()))
    check(edges, group)
    nodes = sorted({x for e in edges for x in e})
    assert sorted(group) == nodes
    assert modularity(edges, group) >= 0.8 * max(modularity(edges, d) for d in divisions(nodes))


def test_no_links_make_no_communities(spark):
    assert communities(spark.createDataFrame([], "a long, b long")).count() == 0


def test_friend_communities_cover_everyone(spark, sf0001):
    group = dict(map(tuple, friend_communities(spark, sf0001).collect()))
    edges = list(map(tuple, friend_edges(spark, sf0001).collect()))
    users = {r["user_id"] for r in parse_friend_lists(spark, sf0001).collect()}
    assert set(group) == users | {x for e in edges for x in e}
    check([e for e in edges if group[e[0]] == group[e[1]]], group)
    assert modularity(edges, group) > 0.3


def test_rules_are_applied_as_by_trying_all(spark):
    pick = random.Random(4)
    items = [f"i{k}" for k in range(12)]
    rules = [(a, None, c, pick.randint(1, 9) / 10) for a in items for c in pick.sample(items, 3) if a != c]
    rules += [(*pick.sample(items, 3), pick.randint(1, 9) / 10) for _ in range(60)]
    baskets = [(k, sorted(pick.sample(items, pick.randint(0, 6)))) for k in range(80)] + [(99, ["unknown"])]
    held = spark.createDataFrame(baskets, "session_id long, basket array<string>")
    index = spark.createDataFrame(rules, "key string, other string, consequent string, confidence double")
    got = dict(map(tuple, apply_rules(held, index, 4).collect()))
    assert len(got) == len(baskets)
    for session, basket in baskets:
        score = defaultdict(float)
        for a, b, c, confidence in rules:
            if a in basket and (b is None or b in basket) and c not in basket:
                score[c] = max(score[c], confidence)
        assert got[session] == sorted(score, key=lambda c: (-score[c], c))[:4]


def test_rules_reach_rows_dealt_out_in_many_parts(spark):
    held = spark.createDataFrame([(k, ["a", "b"] if k % 3 else ["a", "x"]) for k in range(200)], "session_id long, basket array<string>")
    rules = [("a", None, "x", 0.5), ("a", None, "c", 0.5), ("b", "a", "z", 0.75), ("b", None, "z", 0.25), ("a", "q", "y", 1.0)]
    index = spark.createDataFrame(rules, "key string, other string, consequent string, confidence double")
    got = dict(map(tuple, apply_rules(held, index, 2, together=9).collect()))
    assert got == {k: ["z", "c"] if k % 3 else ["c"] for k in range(200)}
    assert {tuple(r["recommendations"]) for r in apply_rules(held, index.limit(0), 2).collect()} == {()}
