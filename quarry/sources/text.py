"""Readers for the plain-text line formats the jobs also accept.

Each reader returns the same shape as the corresponding table, so the parsing and validation
operators apply unchanged:

* adjacency lines ``user<TAB>id,id,...`` -> (user_id BIGINT, friends STRING);
* point lines of whitespace-separated numbers -> (point_id BIGINT, features ARRAY<DOUBLE>);
* centroid files, one centroid per line -> (cluster_id INT, centroid ARRAY<DOUBLE>), the
  cluster id being the line's position in its file;
* basket lines of whitespace-separated item codes -> (items STRING), parsed by ``tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import ASCII_WHITESPACE_TOKEN

_NUMBERS = F.lit(ASCII_WHITESPACE_TOKEN)


def adjacency_scan(spark: SparkSession, path: str) -> DataFrame:
    """User and raw friend text per line; a line without a tab has a null list. Blank lines
    are skipped; a user id that is not an integer fails the read, as the format requires."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parts = F.split("value", "\t", 2)
    return lines.select(F.trim(parts[0]).cast("bigint").alias("user_id"),
                        F.get(parts, 1).alias("friends"))


def _vector(value: str) -> F.Column:
    return F.regexp_extract_all(F.col(value), _NUMBERS, 0).cast("array<double>")


def vector_scan(spark: SparkSession, path: str) -> DataFrame:
    """One point per non-blank line. Points get ids from their position in the input, which
    stays stable across re-reads of the same files."""
    lines = spark.read.text(path).filter(F.trim("value") != "")
    return lines.select(F.monotonically_increasing_id().alias("point_id"), _vector("value").alias("features"))


def centroid_scan(spark: SparkSession, path: str) -> DataFrame:
    """Centroid files, numbered by line within each file (the file names the set).

    A centroid file holds k lines, so it is read whole (``wholetext``) to keep line order;
    each file is one small row.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("seed_file"), F.split(F.col("value"), "\n").alias("_lines"))
    lines = files.select("seed_file", F.posexplode("_lines").alias("cluster_id", "value")).filter(
        F.trim("value") != "")
    return lines.select("seed_file", F.col("cluster_id").cast("int"), _vector("value").alias("centroid"))


def basket_scan(spark: SparkSession, path: str) -> DataFrame:
    """One basket line per row, as written (tokenise with ``tokens`` or ``token_set``)."""
    return spark.read.text(path).select(F.col("value").alias("items"))
