"""How many cases are open at the end of each month, from their opening and closing times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def backlog(cases: DataFrame, group: str, opened: Column, closed: Column) -> DataFrame:
    """(``group``, month, open_requests) for every group and every month from the first to the last opening.

    A case is open at the end of a month if it was opened before and not closed before. Each case
    adds one in the month it was opened and takes one off in the month it was closed; the running sum
    of these changes is the backlog, so no case meets the months in between. Cases closed before they
    opened cancel out. Cases without an opening time are left out; null is a group of its own.
    """
    start, end = F.trunc(opened, "month"), F.trunc(closed, "month")
    known = cases.select(group, start.alias("start"), end.alias("end")).where("start is not null")
    changes = (known.select(group, F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("change")),
        F.struct(F.greatest("start", "end").alias("month"), F.when(F.col("end").isNull(), 0).otherwise(-1).alias("change")))))
        .groupBy(group, "month").agg(F.sum("change").alias("change")))
    first, last = known.agg(F.min("start"), F.max("start")).first()
    if first is None:
        return changes.select(group, "month", F.col("change").alias("open_requests"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    every = changes.select(group).distinct().select(group, months.alias("month"), F.lit(0).alias("change"))
    so_far = Window.partitionBy(group).orderBy("month")
    return (changes.where(F.col("month") <= F.lit(last)).unionByName(every).groupBy(group, "month").agg(F.sum("change").alias("change"))
            .select(group, "month", F.sum("change").over(so_far).alias("open_requests")))
