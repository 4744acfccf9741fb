"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_frame

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order).

    A window without PARTITION BY would move every row into one task. Instead the rows are
    range-partitioned and sorted by ``orderBy``, tagged with their partition and position,
    and checkpointed so the tags never change on recomputation. A table with one row per
    partition then gives each partition its starting offset; it is broadcast, its size being
    the number of partitions.
    """
    cols = df.columns
    tagged = checkpoint_frame(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _LOCAL_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_p"))
    return joined.select(*cols, (F.col("_off") + local + 1).cast("int").alias(name))
