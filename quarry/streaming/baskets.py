"""Running item popularity over the browsing-session stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import token_set
from quarry.session import fresh_dir
from quarry.sources import snapshots
from quarry.streaming.common import file_stream, replace_by_key, run_until_caught_up, upsert_batches

SESSION_FILES = "browse_sessions.parquet"


def stream_item_counts(spark: SparkSession, folder: str, table: str, checkpoint: str,
                       file_glob: str = SESSION_FILES, max_files: int = 100) -> DataFrame:
    """Number of sessions holding each item, kept in the state store and upserted after each
    batch. A session counts an item once however often the line repeats it."""
    items = (file_stream(spark, folder, file_glob, max_files)
             .select(F.explode(token_set("items")).alias("item"))
             .groupBy("item").agg(F.count(F.lit(1)).alias("sessions")))
    writer = items.writeStream.outputMode("update").foreachBatch(upsert_batches(table, replace_by_key(["item"])))
    run_until_caught_up(writer, checkpoint)
    return snapshots.read(spark, table)


def streaming_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number of sessions holding each item over the session stream."""
    work = fresh_dir(spark, "streaming_item_counts")
    return stream_item_counts(spark, data_dir, f"{work}/table", f"{work}/checkpoint")
