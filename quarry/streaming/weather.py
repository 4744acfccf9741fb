"""Daily weather means kept current as readings arrive, with a lateness limit.

A reading is accepted when it arrives (``received_at``) before midnight at the start of the
fourth day after its own calendar day, i.e. up to three days after that day ends. The rule
looks only at the row itself, so the accepted set never depends on arrival order or on how
the stream is cut into batches; later readings go to a side table. The means are kept as
sums and counts per (city, date), added batch by batch, so they equal the means over all
accepted readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.weather import finite_or_null
from quarry.session import checkpoint_frame, fresh_dir
from quarry.sources import snapshots
from quarry.sources.tables import WEATHER_MEASURES, weather_readings
from quarry.streaming.common import add_by_key, file_stream, run_until_caught_up

READING_FILES = "weather_readings.parquet"
LATE_DAYS = 3


def accepted(ts: str = "datetime", arrival: str = "received_at", late_days: int = LATE_DAYS) -> Column:
    deadline = F.date_add(F.to_date(ts), late_days + 1).cast("timestamp_ntz")
    return F.col(arrival) < deadline


def partial_sums(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the count of rows, and per measure the sum and count of non-null values."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in WEATHER_MEASURES:
        v = finite_or_null(m)
        aggs += [F.sum(v).alias(f"{m}_sum"), F.count(v).alias(f"{m}_n")]
    return readings.groupBy(*keys).agg(*aggs)


SUM_COLUMNS = ["readings"] + [c for m in WEATHER_MEASURES for c in (f"{m}_sum", f"{m}_n")]


def means_from_sums(table: DataFrame, keys: list[str], with_count: bool = True) -> DataFrame:
    means = [(F.col(f"{m}_sum") / F.col(f"{m}_n")).alias(m) for m in WEATHER_MEASURES]
    extra = [F.col("readings").cast("long").alias("readings")] if with_count else []
    return table.select(*keys, *means, *extra)


def stream_daily_means(spark: SparkSession, folder: str, table: str, late_table: str, checkpoint: str,
                       file_glob: str = READING_FILES, max_files: int = 100) -> DataFrame:
    """Run the stream to the end of the available files; return (city, date, means, readings).

    Late readings go to ``late_table``, one version per batch (``snapshots.read_all``).
    """
    keys = ["city", "date"]
    merge = add_by_key(keys, SUM_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_ok", accepted()).persist()
        try:
            late = rows.filter(~F.col("_ok")).drop("_ok")
            snapshots.write(late, late_table, batch_id)
            sums = partial_sums(rows.filter(F.col("_ok")).withColumn("date", F.to_date("datetime")), keys)
            empty = spark.createDataFrame([], sums.schema)
            snapshots.upsert(sums, table, batch_id, empty, merge)
        finally:
            rows.unpersist()

    stream = file_stream(spark, folder, file_glob, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(sink), checkpoint)
    return means_from_sums(snapshots.read(spark, table), keys)


def streaming_daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means per city and date over the reading stream, late readings set aside."""
    work = fresh_dir(spark, "streaming_daily_weather_means")
    return stream_daily_means(spark, data_dir, f"{work}/table", f"{work}/late", f"{work}/checkpoint")


_PERIODS = ("year", "quarter", "month", "day")


def _batch_key(period: str, ts: str = "received_at") -> Column:
    """Arrival batch number, increasing with time: 2016, 20163, 201607 or 20160704."""
    y = F.year(ts).cast("long")
    if period == "year":
        return y
    if period == "quarter":
        return y * 10 + F.quarter(ts)
    if period == "month":
        return y * 100 + F.month(ts)
    return (y * 100 + F.month(ts)) * 100 + F.dayofmonth(ts)


def newest_sums(spark: SparkSession, table: str) -> DataFrame | None:
    """The sums of every arrival batch as the last run that wrote it left them; None before any run."""
    rows = snapshots.read_all(spark, table)
    if rows is None:
        return None
    return rows.join(rows.groupBy("batch").agg(F.max("run").alias("run")), ["batch", "run"])


def upsert_daily_means(readings: DataFrame, table: str, period: str = "month") -> DataFrame:
    """Keep daily means per (city, year, day_of_year) current, given all readings so far.

    Readings are summed by arrival batch (one per ``period`` of ``received_at``) and day. A run
    writes the day sums of those batches only that have got readings since they were last
    written, all in one pass, and they take the place of the batch's earlier sums. So a batch may
    be applied while its period still runs, and no reading is lost or counted twice whenever runs
    stop and resume. A day's means are totals over its batches. Returns the means.
    """
    if period not in _PERIODS:
        raise ValueError(f"period must be one of {_PERIODS}")
    spark = readings.sparkSession
    keys = ["city", "year", "day_of_year"]
    dated = (readings.withColumn("batch", _batch_key(period))
             .withColumn("year", F.year("datetime").cast("int"))
             .withColumn("day_of_year", F.dayofyear("datetime").cast("int")))
    sums = checkpoint_frame(partial_sums(dated, ["batch", *keys]))
    stored = newest_sums(spark, table)
    run = snapshots.latest(spark, table)
    if stored is not None:
        def sizes(df: DataFrame) -> DataFrame:
            return df.groupBy("batch").agg(F.sum("readings").alias("n"))
        changed = sizes(sums).join(sizes(stored), ["batch", "n"], "left_anti").select("batch")
        sums = checkpoint_frame(sums.join(changed, "batch", "left_semi"))
    if stored is None or not sums.isEmpty():
        run = 0 if run is None else run + 1
        snapshots.write(sums.withColumn("run", F.lit(run)), table, run)
    days = newest_sums(spark, table).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return means_from_sums(days, keys, with_count=False)


def upsert_daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means from the whole reading history, kept by quarterly arrival batches."""
    return upsert_daily_means(weather_readings(spark, data_dir), fresh_dir(spark, "daily_weather_table"),
                              period="quarter")
