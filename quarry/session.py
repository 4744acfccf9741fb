"""Session helpers: building a session, finding the shared work folder, storing intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the package relies on: adaptive execution for runtime re-planning and
# skew splitting, and a session time zone so calendar functions never depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect; used by tests and the command line."""
    builder = SparkSession.builder.master(master).appName("quarry")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, side outputs and streaming checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
    shared storage. Only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored_frame(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: this cuts lineage, and Spark picks
    later joins by the size of the files."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def split_frame(df: DataFrame, name: str, by: str) -> DataFrame:
    """Like :func:`stored_frame`, with the rows in a folder for each value of the last column ``by``, so that a
    filter on it reads only the rows it keeps."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.partitionBy(by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Grouped-pandas and ``mapInPandas`` stages run package code on the executors. The package
    is zipped once per application and added with ``addPyFile``, so the workers import the
    same code whatever their working directory or installed packages.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-py-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("quarry", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
