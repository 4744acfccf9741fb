"""From raw documents to a training corpus.

Each stage is (name, function of (spark, docs, data folder)) and works on all that the one before it
kept; its result is written as Parquet and read again as the next one's documents.

All stages take empty tables and further columns, which they pass on. Texts of any length are read
whole. How each treats null and empty texts, null ids and repeated rows is said with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import benchmark_matches
from quarry.llm.importance import select_by_importance
from quarry.llm.mixing import TARGET_WEIGHTS, mix_sources
from quarry.llm.near_duplicates import near_duplicate_classes, settle
from quarry.llm.personal_data import redact
from quarry.session import fresh_dir
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike labelled good text. Repeated rows are kept or dropped together."""
    return select_by_importance(docs, read_table(spark, data_dir, "labels")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    Texts without words are no copies of each other, and rows without an id are kept. Rows that share
    an id are kept or dropped together.
    """
    classes, *_ = near_duplicate_classes(docs)
    return without(docs, classes.where("doc_id != class_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item. Rows without an id are kept."""
    return without(docs, benchmark_matches(docs, read_table(spark, data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. A null text becomes an empty one."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of languages and sources.

    Null languages and sources count as values of their own; documents without words cost nothing.
    """
    return mix_sources(docs, TARGET_WEIGHTS)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose doc_id is listed; rows without an id stay."""
    return docs.join(settle(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that all stages leave, with the epoch in which each is to be read."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
