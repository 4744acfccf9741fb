"""Weather time series: daily means, day-of-year normals, comfort flags and windows.

Calendar parts come from the reading's calendar date: ``year`` and ``day_of_year`` (1..366,
not leap-adjusted, so 1 March is day 60 or 61). Measures that are NaN count as missing.
Normals are means of daily means, so every year weighs the same however many readings it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import calendar_day_of_year, calendar_year, start_of_window
from quarry.sources.tables import WEATHER_MEASURES

NORMAL_MEASURES = ["temperature", "humidity", "wind_speed"]

# Comfortable ranges (exclusive bounds): kelvin, percent, metres per second.
COMFORT_BOUNDS = {
    "temperature": (290.0, 300.0),
    "humidity": (60.0, 90.0),
    "wind_speed": (0.0, 2.0),
}
FLAG_NAMES = {"temperature": "temperature_ok", "humidity": "humidity_ok", "wind_speed": "wind_ok"}
SUM_NAMES = {"temperature": "temperature_sum", "humidity": "humidity_sum", "wind_speed": "wind_sum"}


def finite_or_null(c: str | Column) -> Column:
    """NaN becomes null so that averages skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def with_calendar(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.withColumn("year", calendar_year(ts)).withColumn("day_of_year", calendar_day_of_year(ts))


def daily_means(readings: DataFrame, keys: Sequence[str] = ("city",), ts: str = "datetime",
                measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Mean of each measure per key, year and day of year, skipping nulls and NaN."""
    keys = list(keys)
    return (with_calendar(readings.select(*keys, ts, *measures), ts)
            .groupBy(*keys, "year", "day_of_year")
            .agg(*[F.avg(finite_or_null(m)).alias(m) for m in measures]))


def monthly_normals(readings: DataFrame, keys: Sequence[str] = ("city",), ts: str = "datetime",
                    measures: Sequence[str] = NORMAL_MEASURES) -> DataFrame:
    """Mean over years of each calendar month's mean, per key and month (1-12): every year
    weighs the same, as for the day-of-year normals."""
    keys = list(keys)
    monthly = (readings.select(*keys, F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"),
                               *[finite_or_null(m).alias(m) for m in measures])
               .groupBy(*keys, "year", "month").agg(*[F.avg(m).alias(m) for m in measures]))
    return monthly.groupBy(*keys, "month").agg(*[F.avg(m).alias(m) for m in measures])


def complete_days(readings: DataFrame, measures: Sequence[str], key: str = "city", ts: str = "datetime") -> DataFrame:
    """(``key``, date, means, readings) for every date from a key's first to its last, none missing.

    A date without a mean gets the value on the straight line, by days, between the nearest dates before
    and after that have one, each measure by itself; before the first and after the last it stays null.
    Every day adds the empty days up to the next one, so no calendar is joined.
    """
    daily = (readings.groupBy(key, F.to_date(ts).alias("date"))
             .agg(*[F.avg(finite_or_null(m)).alias(m) for m in measures], F.count(F.lit(1)).alias("readings")))
    days = Window.partitionBy(key).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(days), 1), F.col("date"))
    own = F.col("date") == F.col("_first")
    spread = (daily.withColumn("_until", until).withColumnRenamed("date", "_first")
              .withColumn("date", F.explode(F.sequence("_first", "_until")))
              .select(key, "date", *[F.when(own, F.col(m)).alias(m) for m in measures],
                      F.when(own, F.col("readings")).otherwise(0).alias("readings")))
    back = Window.partitionBy(key).orderBy(F.desc("date"))  # frames that look ahead take quadratic time, so look back twice
    so_far = (Window.unboundedPreceding, Window.currentRow)
    filled = []
    for m in measures:
        known = F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("v")))
        before = F.last(known, ignorenulls=True).over(days.rowsBetween(*so_far))
        after = F.last(known, ignorenulls=True).over(back.rowsBetween(*so_far))
        share = F.datediff(F.col("date"), before["date"]) / F.nullif(F.datediff(after["date"], before["date"]), F.lit(0))
        filled.append(F.coalesce(F.col(m), before["v"] + (after["v"] - before["v"]) * share).alias(m))
    return spread.select(key, "date", *filled, "readings")


def day_of_year_normals(daily: DataFrame, keys: Sequence[str] = ("city",),
                        measures: Sequence[str] = NORMAL_MEASURES) -> DataFrame:
    """Mean over years of the daily means, per key and day of year."""
    keys = list(keys)
    return daily.groupBy(*keys, "day_of_year").agg(*[F.avg(m).alias(m) for m in measures])


def range_flag(c: str, lo: float, hi: float) -> Column:
    """1 when lo < c < hi, 0 otherwise, null when c is null (both bounds strict)."""
    return ((F.col(c) > F.lit(lo)) & (F.col(c) < F.lit(hi))).cast("int")


def comfort_flags(normals: DataFrame, bounds: Mapping[str, tuple[float, float]] = COMFORT_BOUNDS) -> DataFrame:
    return normals.select("*", *[range_flag(m, lo, hi).alias(FLAG_NAMES[m]) for m, (lo, hi) in bounds.items()])


def frame_bounds(days: int) -> tuple[int, int]:
    """Rows before and after the centre of a window of ``days`` rows; even lengths lean ahead."""
    return (days - 1) // 2, days // 2


def centered_window(days: int, keys: Sequence[str] = ("city",), order: str = "day_of_year") -> Window:
    """A frame of ``days`` rows around each row, per key. Rows, not days: gaps are spanned and
    nothing wraps at the year end. One key's frame holds at most 366 normals."""
    lo, hi = frame_bounds(days)
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-lo, hi)


def comfort_window_sums(normals: DataFrame, days: int = 21, keys: Sequence[str] = ("city",),
                        bounds: Mapping[str, tuple[float, float]] = COMFORT_BOUNDS) -> DataFrame:
    """Each normal row's flags and the sums of the non-null flags over its centred frame."""
    keys = list(keys)
    flagged = comfort_flags(normals, bounds)
    w = centered_window(days, keys)
    flags = [FLAG_NAMES[m] for m in bounds]
    sums = [F.sum(FLAG_NAMES[m]).over(w).alias(SUM_NAMES[m]) for m in bounds]
    return flagged.select(*keys, "day_of_year", *flags, *sums)


def comfort_windows(normals: DataFrame, days: int = 21, year: int = 2021, keys: Sequence[str] = ("city",),
                    bounds: Mapping[str, tuple[float, float]] = COMFORT_BOUNDS) -> DataFrame:
    """Start dates (placed in ``year``) of every window of ``days`` normal rows that all lie
    inside every bound. Overlapping windows are all reported."""
    keys = list(keys)
    lo, _ = frame_bounds(days)
    flagged = comfort_flags(normals, bounds)
    inside = [F.coalesce(F.col(FLAG_NAMES[m]) == 1, F.lit(False)) for m in bounds]
    all_ok = inside[0]
    for flag in inside[1:]:
        all_ok = all_ok & flag
    all_ok = all_ok.cast("int")  # a null normal (null flag) fails every window holding it
    w = centered_window(days, keys)
    framed = flagged.select(*keys, "day_of_year", F.count(F.lit(1)).over(w).alias("_rows"),
                            F.sum(all_ok).over(w).alias("_ok"))
    centres = framed.filter((F.col("_rows") == days) & (F.col("_ok") == days))
    return centres.select(*keys, start_of_window(year, "day_of_year", lo).alias("start_date"))


def latest_readings(readings: DataFrame, keys: Sequence[str] = ("city", "datetime"),
                    measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """One reading per (city, datetime): the latest ``received_at``; remaining ties go to the
    greatest stored measures in order, null lowest (NaN orders above every number). Values
    are kept as stored; the daily means skip NaN.

    A ``max`` over a struct combines map-side, so repeated and corrected readings of one
    instant never have to meet in a sort.
    """
    keys = list(keys)
    best = F.max(F.struct(F.col("received_at"), *[F.col(m) for m in measures]))
    return (readings.groupBy(*keys).agg(best.alias("_v"))
            .select(*keys, *[F.col(f"_v.{m}").alias(m) for m in measures], F.col("_v.received_at").alias("received_at")))


def city_year_readings(readings: DataFrame, city: str, year: int, ts: str = "datetime") -> DataFrame:
    """Readings of one city in one calendar year, written as a range on the raw timestamp so
    the Parquet scan can skip row groups by their statistics."""
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return readings.filter((F.col("city") == city) & (F.col(ts) >= start) & (F.col(ts) < end))


def comfort_windows_by_length(normals: DataFrame, lengths: Sequence[int], year: int = 2021,
                              keys: Sequence[str] = ("city",),
                              bounds: Mapping[str, tuple[float, float]] = COMFORT_BOUNDS) -> DataFrame:
    """``comfort_windows`` for several window lengths at once: (keys..., days, start_date).

    All frames share one partitioning and order, so Spark sorts each key's normals once and
    evaluates every frame over that sort; each row then emits one start per length it centres.
    """
    keys = list(keys)
    flagged = comfort_flags(normals, bounds)
    inside = [F.coalesce(F.col(FLAG_NAMES[m]) == 1, F.lit(False)) for m in bounds]
    all_ok = inside[0]
    for flag in inside[1:]:
        all_ok = all_ok & flag
    cols = []
    for days in lengths:
        w = centered_window(days, keys)
        lo, _ = frame_bounds(days)
        centre = (F.count(F.lit(1)).over(w) == days) & (F.sum(all_ok.cast("int")).over(w) == days)
        cols.append(F.when(centre, F.struct(F.lit(days).alias("days"),
                                            start_of_window(year, "day_of_year", lo).alias("start_date"))))
    starts = flagged.select(*keys, F.array(*cols).alias("_starts"))
    return (starts.select(*keys, F.explode("_starts").alias("_s")).filter(F.col("_s").isNotNull())
            .select(*keys, F.col("_s.days").alias("days"), F.col("_s.start_date").alias("start_date")))
