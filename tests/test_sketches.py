"""Lossy-counting estimates stay within their error bounds."""

from __future__ import annotations

import pytest
from compare import oracle, rows_of
from pyspark.sql import functions as F

from quarry.functions.tokens import token_set
from quarry.operators.sketches import lossy_counts
from quarry.plans import baskets as bk
from quarry.plans import requests as rq


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_frequent_items_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n = oracle(data_dir, "SELECT count(*) FROM browse_sessions")[0][0]
    eps = bk.APPROX_EPSILON
    true = dict(oracle(data_dir, bk.ITEM_SESSION_COUNTS_SQL))
    got = dict(rows_of(bk.approx_frequent_items(spark, data_dir)))
    for item, c in true.items():
        if c >= bk.MIN_COUNT + eps * n:
            assert item in got
        if c < bk.MIN_COUNT - eps * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true[item]) <= eps * n


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_top_complaint_types_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n = oracle(data_dir, "SELECT count(*) FROM service_requests")[0][0]
    eps = rq.APPROX_EPSILON
    true = dict(oracle(data_dir, rq.COMPLAINT_TYPE_COUNTS_SQL))
    c10 = sorted(true.values(), reverse=True)[9]
    got = dict(rows_of(rq.approx_top_complaint_types(spark, data_dir)))
    assert len(got) <= 10
    for key, c in true.items():
        if c > c10 + 2 * eps * n:
            assert key in got
        if c < c10 - 2 * eps * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - true[key]) <= eps * n


def test_small_memory_regime_keeps_bounds(spark, sf001):
    """A coarse epsilon over many partitions forces deletions; the bounds must still hold."""
    baskets = (spark.read.parquet(f"{sf001}/browse_sessions.parquet").repartition(7)
               .select(token_set("items").alias("basket")))
    eps = 0.02
    n = baskets.count()
    est = dict(rows_of(lossy_counts(baskets, "basket", eps)))
    true = dict(rows_of(baskets.select(F.explode("basket").alias("i")).groupBy("i").count()))
    assert len(est) < len(true)
    for item, c in true.items():
        e = est.get(item, 0)
        assert c - eps * n <= e <= c
