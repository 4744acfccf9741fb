"""Merkle manifests, shards and hard negatives against plain versions on small and odd tables."""

from __future__ import annotations

import hashlib
import heapq
import math

import numpy as np
import pytest
from odd_rows import no_docs, odd_docs
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, manifest, sharding
from quarry.llm.places import numbered

__all__ = ["no_docs", "odd_docs"]  # fixtures


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def found_root(row, leaf: str) -> str:
    """Follow the stored path from ``leaf``, step by step."""
    path = row["path"]
    for i in range(0, len(path), manifest.STEP):
        side, other = path[i], path[i + 1: i + manifest.STEP].hex()
        leaf = digest(*{0: (leaf, other), 1: (other, leaf), 2: (leaf,)}[side])
    return leaf


@pytest.mark.parametrize("sizes", [[1], [65, 3, 1], [130, 64, 7]])
def test_every_row_proves_its_root(spark, sizes):
    rows = [(i * 10 + g, f"text {i}", ["de", None, "é"][g], i) for g, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int").repartition(5)
    found = manifest.merkle_manifest(table, ["doc_id", "text", "lang"], keep=["n"])
    found = found.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("wrong", manifest.folded(F.reverse("leaf"), F.col("path")))
    subroots = {lang: climb([digest(*map(written, r[:3])) for r in sorted(rows) if r[2] == lang]) for lang in {r[2] for r in rows}}
    root = climb([subroots[x] for x in sorted(subroots, key=lambda x: (x is not None, x))])
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows)
    for i, text, lang, n in rows:
        row = got[i]
        assert (row["n"], row["leaf"], row["subroot"], row["root"]) == (n, digest(*map(written, (i, text, lang))), subroots[lang], root)
        assert found_root(row, row["leaf"]) == row["again"] == root
        assert row["wrong"] != root


def test_manifest_takes_odd_rows(odd_docs, no_docs):
    fields = ["doc_id", "text", "epoch"]
    got = manifest.merkle_manifest(odd_docs, fields, keep=["n_tokens"]).collect()
    leaves = sorted((r[0] is not None, r[0] or 0, digest(*(written(r[c]) for c in fields))) for r in odd_docs.collect())
    assert {r["root"] for r in got} == {climb([x[2] for x in leaves])}
    assert sorted(r["leaf"] for r in got) == sorted(x[2] for x in leaves)
    assert manifest.merkle_manifest(no_docs, fields).count() == 0


def test_places_have_no_gaps_in_groups_of_equal_rows(spark):
    rows = spark.range(0, 3000, numPartitions=7).select((F.col("id") % 3 % 2).alias("g"), F.lit("same").alias("x"))
    got = [(r["g"], r["at"]) for r in numbered(rows, "g", ["x"], "at").collect()]
    assert sorted(got) == [(0, i) for i in range(2000)] + [(1, i) for i in range(1000)]


def test_shards_follow_the_longest_first(spark, odd_docs, no_docs):
    rows = [(i, "x" * (i * i % 97)) for i in range(60)] + [(100 + i, "copy " * 9) for i in range(40)]
    got = {r["doc_id"]: r for r in sharding.deal_to_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    groups: dict[str, int] = {}
    for _, text in rows:
        groups[text] = groups.get(text, 0) + len(text) + 1
    loads = [0] * 4
    heapq.heapify(loads)
    for size in sorted(groups.values(), reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    dealt: dict[int, list] = {}
    for r in got.values():
        dealt.setdefault(r["shard"], []).append(r)
    assert sorted(sum(r["size"] for r in x) for x in dealt.values()) == sorted(loads)
    assert len({got[i]["shard"] for i in range(100, 140)}) == 1
    for x in dealt.values():
        assert [r["slot"] for r in sorted(x, key=lambda r: r["doc_id"])] == list(range(len(x)))
    odd = sharding.deal_to_shards(odd_docs.withColumn("slot", F.lit("mine")).withColumn("item", F.lit(1)), 3).collect()
    assert len(odd) == odd_docs.count() and len({r["shard"] for r in odd if r["size"] == 1}) == 1
    assert sharding.deal_to_shards(no_docs, 3).count() == 0


def test_small_groups_are_bundled(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ITEMS", 64)
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 4000).alias("text"))
    got = sharding.deal_to_shards(rows, 4).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    sizes = [r["size"] for r in got]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= sum(sizes) / 64 * 2
    together = sharding.deal_to_shards(rows.withColumn("copy", F.col("doc_id") % 4000), 4)
    assert together.groupBy("copy").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (100, 64, 129), (5, 0, 3)])
def test_strassen_is_exact(shape):
    pick = np.random.default_rng(1)
    m, k, n = shape
    for high in (10, 1 << 28):
        a, b = pick.integers(-high, high, (m, k)), pick.integers(-high, high, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, is_anchor, positives, negatives):
    fine = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(fine[a][1], fine[b][1]))
    out = []
    for a in filter(is_anchor, fine):
        ranked = sorted((-score(a, b), b) for b in fine if b != a)
        for p, i in [x for x in ranked if fine[x[1]][0] == fine[a][0]][:positives]:
            close = [(s, j) for s, j in ranked if fine[j][0] != fine[a][0] and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, i, r, j, -p, -s) for r, (s, j) in enumerate(close[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", (7, 50))
    pick = np.random.default_rng(2)
    rows = [(i, int(i % 4), (pick.normal(size=40) * 0.1 + np.eye(40)[i % 3]).round(1 if i % 2 else 9).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[5][2]) for i in range(20)]  # ties
    schema = "vec_id long, label int, embedding array<double>"
    table = spark.createDataFrame(rows, schema)
    got = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0", 3, 4, block_rows=90)
    expected = plain_negatives(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == expected
    odd = [(2000, None, [1.0] * 40), (2010, 1, None), (2020, 1, [math.nan] * 40), (2030, 1, [None] * 40), (None, 1, [1.0] * 40),
           (2040, 1, [1e300] * 40), (2050, 1, [math.inf]), rows[3]]
    more = table.union(spark.createDataFrame(odd, schema)).withColumn("score", F.lit("mine"))
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(more, "vec_id % 10 = 0", 3, 4).collect())) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), "true").count() == 0
    short = spark.createDataFrame([(1, 0, [1.0]), (2, 0, [1.0, 5.0]), (3, 1, [0.5]), (4, 1, [])], schema)
    assert list(map(tuple, hard_negatives.mine_hard_negatives(short, "vec_id = 1").collect())) == [(1, 2, 1, 3, 65536, 32768)]
