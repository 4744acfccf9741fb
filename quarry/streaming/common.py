"""Shared pieces of the streaming jobs: file sources, run-to-completion, keyed merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.sources import snapshots


def file_stream(spark: SparkSession, folder: str, file_glob: str, max_files: int = 100) -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob`` as a stream, ``max_files`` per batch.

    A match may be a file or a folder of part files. The schema is taken from the files present;
    new files appearing later are picked up by the next run, and the checkpoint remembers which
    files were already read.
    """
    path = f"{folder.rstrip('/')}/{file_glob}"
    if not any(c in file_glob for c in "*?[{"):  # Spark streams single files only through a pattern
        path = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files)).parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop. A later call with the same checkpoint
    resumes after the last committed batch, so no row is counted twice or lost."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that replaces the table's row for every key in the batch (null is a key value)."""
    def merge(base: DataFrame, batch: DataFrame) -> DataFrame:
        cond = [base[k].eqNullSafe(batch[k]) for k in keys]
        return base.join(batch, cond, "left_anti").unionByName(batch)
    return merge


def add_by_key(keys: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that adds the batch's numeric columns to the table's, key by key."""
    def merge(base: DataFrame, batch: DataFrame) -> DataFrame:
        both = base.unionByName(batch)
        return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])
    return merge


def upsert_batches(table: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                   prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes version ``batch_id`` = merge(previous, batch)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows = rows.persist()
        try:
            empty = rows.sparkSession.createDataFrame([], rows.schema)
            snapshots.upsert(rows, table, batch_id, empty, merge)
        finally:
            rows.unpersist()
    return sink
