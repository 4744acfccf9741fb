"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

from quarry.functions.combos import sub_lists
from quarry.operators.graph import recommend
from quarry.plans import friends as fr
from quarry.plans import requests as rq
from quarry.plans import weather as wp


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reads_one_column_and_never_sorts_everything(spark, sf001):
    plan = _plan(rq.top_complaint_types(spark, sf001))
    assert "ReadSchema: struct<complaint_type:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_top_per_group_is_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(rq.top_complaint_per_borough(spark, sf001))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_city_year_filters_reach_the_scan(spark, sf001):
    plan = _plan(wp.scaled_daily_features(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(city,Brambamoor)" in pushed[0] and "GreaterThanOrEqual(datetime" in pushed[0]


def test_per_user_top_n_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(recommend(fr.accepted_lines(spark, sf001)))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_groups_are_dealt_out_before_their_lists_are_collected(spark):
    items = spark.range(2000).selectExpr("id % 3 AS owner", "id AS item")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sub_lists(items, "owner", "item", 256)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    between = plan[plan.index("collect_list"): plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(owner" in between and "_sub" in between
