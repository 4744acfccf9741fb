"""Request counts and upserts over the request export read as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.operators.latest import LATEST_COLUMNS, merge_latest
from quarry.session import fresh_dir
from quarry.sources import snapshots
from quarry.streaming.common import file_stream, replace_by_key, run_until_caught_up, upsert_batches

REQUEST_FILES = "service_requests.parquet"


def stream_complaint_counts(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            file_glob: str = REQUEST_FILES, max_files: int = 100) -> DataFrame:
    """Running requests per complaint type (null a group), kept in the streaming state store.

    After each batch the updated counts replace their rows in ``table``. Returns the table.
    """
    counts = (file_stream(spark, folder, file_glob, max_files)
              .groupBy("complaint_type").agg(F.count(F.lit(1)).alias("ct")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        upsert_batches(table, replace_by_key(["complaint_type"])))
    run_until_caught_up(writer, checkpoint)
    return snapshots.read(spark, table)


def stream_top_complaint_per_borough(spark: SparkSession, folder: str, table: str, checkpoint: str,
                                     file_glob: str = REQUEST_FILES, max_files: int = 100) -> DataFrame:
    """Most frequent complaint type per borough, updated after every batch.

    (borough, complaint_type) counts live in the state store; each batch upserts the changed
    pairs into ``table``/pairs and rewrites the per-borough winners in ``table``/top.
    """
    pairs_table, top_table = f"{table}/pairs", f"{table}/top"
    counts = (file_stream(spark, folder, file_glob, max_files)
              .groupBy("borough", "complaint_type").agg(F.count(F.lit(1)).alias("ct")))
    upsert_pairs = upsert_batches(pairs_table, replace_by_key(["borough", "complaint_type"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_pairs(batch, batch_id)
        pairs = snapshots.read(spark, pairs_table, batch_id)
        snapshots.write(fq.top_value_per_group(pairs, "borough", "complaint_type"), top_table, batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return snapshots.read(spark, top_table)


def stream_request_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str,
                          file_glob: str = REQUEST_FILES, max_files: int = 100) -> DataFrame:
    """Merge each batch of request rows into ``table`` by unique key, keeping the newest
    version; arrival order never decides, so the table equals the batch upsert's."""
    rows = file_stream(spark, folder, file_glob, max_files).select(*LATEST_COLUMNS)
    writer = rows.writeStream.foreachBatch(upsert_batches(table, merge_latest))
    run_until_caught_up(writer, checkpoint)
    return snapshots.read(spark, table)


def streaming_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running requests per complaint type over the request files read as a stream."""
    work = fresh_dir(spark, "streaming_complaint_counts")
    return stream_complaint_counts(spark, data_dir, f"{work}/table", f"{work}/checkpoint")


def streaming_top_complaint_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent complaint type per borough, kept current over the request stream."""
    work = fresh_dir(spark, "streaming_top_complaint_per_borough")
    return stream_top_complaint_per_borough(spark, data_dir, f"{work}/table", f"{work}/checkpoint")


def streaming_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table kept at each request's newest version as the export streams in."""
    work = fresh_dir(spark, "streaming_request_upsert")
    return stream_request_upsert(spark, data_dir, f"{work}/table", f"{work}/checkpoint")
