"""Writers and readers for the text and CSV outputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values exactly: doubled quotes escape quotes, and the writer must not
# trim leading or trailing blanks (its default does).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_lines(df: DataFrame, line: Column, path: str, order: Sequence[Column] = (),
                files: int | None = None) -> None:
    """Write one text line per row. With ``order`` the part files, read in name order, hold
    the lines in that order: the global sort range-partitions, so no single task sorts all.
    ``files`` merges the sorted partitions into at most that many files, keeping the order;
    use it only for outputs known to be small."""
    out = df.withColumn("_line", line)
    if order:
        out = out.orderBy(*order)
    out = out.select(F.col("_line").alias("value"))
    if files is not None:
        out = out.coalesce(files)
    out.write.text(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write files of at most ``rows_per_file`` rows: a file with line breaks inside quotes can only be
    read by one task."""
    df.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
