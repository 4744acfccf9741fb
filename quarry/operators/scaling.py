"""Min-max scaling of feature columns within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def min_max_scaled(df: DataFrame, features: Sequence[str], groups: Sequence[str] = (),
                   out: str = "features") -> DataFrame:
    """Add ``out`` = array of (x - min) / (max - min) per feature, or 0.5 for a constant one.

    Minimum and maximum are taken within each group with a window; the day tables scaled here
    hold at most 366 rows per group. Rows with a null feature must be removed first.
    """
    w = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    scaled = []
    for f in features:
        lo = F.min(f).over(w)
        hi = F.max(f).over(w)
        x = F.col(f).cast("double")
        scaled.append(F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo)))
    return df.withColumn(out, F.array(*scaled))
