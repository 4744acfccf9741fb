"""Numbering the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored_frame

LOCAL_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the low 33 bits


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row in its group, from 0 without gaps, by ``order`` (nulls first).

    ``group`` must not be null. Rows that are equal in ``order`` keep the order in which they were
    first stored, so even a group of equal rows is spread over tasks. The rows are sorted by ranges
    and each partition learns how many rows of its groups lie in the partitions before it.
    """
    fixed = stored_frame(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")
    ordered = stored_frame(fixed.orderBy(group, *order, "_row").withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", LOCAL_BITS)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored_frame(
        ordered.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")), "starts")
    return (ordered.withColumn("_part", part).join(starts, [group, "_part"])
            .select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name)))
