"""Tables kept as numbered Parquet versions, for replacing loads and upserts.

``<table>/v=<n>/a=<attempt>/`` holds one write of version n, and the version counts once an
attempt carries Spark's ``_SUCCESS`` marker. Readers take the highest complete version. A
version that is complete is never written again, so rerunning a load or re-executing a
streaming batch under the same number leaves the table unchanged; a write that died half way
left only Spark's temporary files, which readers ignore, and the next attempt writes beside
it. Nothing is ever deleted: older versions stay in place as the table's history.

Folders are listed through the Hadoop file system of the path, so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = "v="
_ATTEMPT = "a="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def _numbered(spark: SparkSession, table: str) -> list[int]:
    """Version numbers with a folder, complete or not, descending."""
    names = _children(spark, table, _VERSION)
    return sorted((int(n[len(_VERSION):]) for n in names if n[len(_VERSION):].isdigit()), reverse=True)


def _version_dir(table: str, version: int) -> str:
    return f"{table}/{_VERSION}{version:012d}"


def complete_path(spark: SparkSession, table: str, version: int) -> str | None:
    """The folder of a finished write of ``version``, or None."""
    folder = _version_dir(table, version)
    for name in sorted(_children(spark, folder, _ATTEMPT)):
        p, fs = _fs(spark, f"{folder}/{name}/_SUCCESS")
        if fs.exists(p):
            return f"{folder}/{name}"
    return None


def is_complete(spark: SparkSession, table: str, version: int) -> bool:
    return complete_path(spark, table, version) is not None


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete version numbers of a table, ascending."""
    return sorted(v for v in _numbered(spark, table) if is_complete(spark, table, v))


def latest(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest complete version (below ``before`` when given), or None.

    One listing, then completion checks from the newest down, so the cost does not grow
    with the table's history.
    """
    for v in _numbered(spark, table):
        if (before is None or v < before) and is_complete(spark, table, v):
            return v
    return None


def read(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    v = latest(spark, table) if version is None else version
    path = None if v is None else complete_path(spark, table, v)
    if path is None:
        raise FileNotFoundError(f"table {table} has no complete version {'' if v is None else v}")
    return spark.read.parquet(path)


def read_all(spark: SparkSession, table: str) -> DataFrame | None:
    """Every complete version together, for append-only side tables (one version per batch)."""
    paths = [complete_path(spark, table, v) for v in versions(spark, table)]
    return spark.read.parquet(*paths) if paths else None


def write(df: DataFrame, table: str, version: int) -> bool:
    """Write ``df`` as version ``version`` unless that version is already complete.

    Returns True when it wrote. Each attempt goes to a new folder, so no earlier file is
    replaced or removed.
    """
    spark = df.sparkSession
    if is_complete(spark, table, version):
        return False
    df.write.parquet(f"{_version_dir(table, version)}/{_ATTEMPT}{uuid.uuid4().hex}")
    return True


def replace(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the table's new current version and return it as read back."""
    spark = df.sparkSession
    current = latest(spark, table)
    version = 0 if current is None else current + 1
    write(df, table, version)
    return read(spark, table, version)


def upsert(batch: DataFrame, table: str, version: int, empty: DataFrame,
           merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write version ``version`` = merge(newest version below it, batch).

    Basing the merge on the newest version *below* the batch's number makes a re-executed
    batch produce the same version again instead of merging twice.
    """
    spark = batch.sparkSession
    if is_complete(spark, table, version):
        return
    base_version = latest(spark, table, before=version)
    base = empty if base_version is None else read(spark, table, base_version)
    write(merge(base, batch), table, version)
