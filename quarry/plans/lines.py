"""Loading raw text files of friend lists, points and baskets into the tables that the other jobs read.

A friend line is ``user<TAB>id,id,...`` (no tab if there is no list), a point line holds numbers and a
basket line item codes, both separated by white space. Every line counts, repeated and blank ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.plans.points import DIMS
from quarry.session import stored_frame
from quarry.sources.tables import table_path

INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("long"))


def friend_lines(lines: DataFrame) -> DataFrame:
    """(user_id, friends, reason): ids as written, blanks and empty pieces left out."""
    parts = F.split("value", "\t", 2)
    pieces = F.filter(F.transform(F.split(F.coalesce(F.get(parts, 1), F.lit("")), ","), lambda p: F.trim(p)), lambda p: p != "")
    read = lines.select("value", whole_number(F.trim(parts[0])).alias("user_id"), F.transform(pieces, whole_number).alias("friends"))
    reason = (F.when(F.col("user_id").isNull(), "user id is no integer")
              .when(F.exists("friends", lambda x: x.isNull()), "friend id is no integer"))
    return read.withColumn("reason", reason)


def point_lines(lines: DataFrame, dims: int = DIMS) -> DataFrame:
    """(point_id, features, reason): a point has exactly ``dims`` finite numbers."""
    read = lines.select("value", F.monotonically_increasing_id().alias("point_id"), tokens("value").alias("_words"))
    number = F.transform("_words", lambda w: F.when(w.rlike(NUMBER), w.try_cast("double")))
    reason = (F.when(F.size("_words") != dims, F.concat(F.size("_words").cast("string"), F.lit(f" values instead of {dims}")))
              .when(F.exists("features", lambda x: x.isNull() | (F.abs(x) == float("inf"))), "value is no finite number"))
    return read.withColumn("features", number).withColumn("reason", reason).drop("_words")


def basket_lines(lines: DataFrame) -> DataFrame:
    """(session_id, items, reason): each line is a session of its own, a blank one an empty basket."""
    return lines.select("value", F.monotonically_increasing_id().alias("session_id"), tokens("value").alias("items"),
                        F.lit(None).cast("string").alias("reason"))


def load_line_files(spark: SparkSession, friends: str, points: str, baskets: str, out_dir: str, dims: int = DIMS) -> DataFrame:
    """(file, lines, loaded, rejected) after loading three text files, or folders of them, into ``out_dir``.

    ``out_dir`` then serves the friend, k-means and basket jobs as their data folder. Rejected lines lie in
    its folder ``rejected`` as (file, line, reason).
    """
    counts, rejected = None, None
    for name, path, table, read in (("friends", friends, "friend_lists", friend_lines),
                                    ("points", points, "kmeans_points", lambda lines: point_lines(lines, dims)),
                                    ("baskets", baskets, "browse_sessions", basket_lines)):
        parsed = stored_frame(read(spark.read.text(path)), "lines")
        good = F.col("reason").isNull()
        parsed.where(good).drop("value", "reason").write.parquet(table_path(out_dir, table))
        bad = parsed.where(~good).select(F.lit(name).alias("file"), F.col("value").alias("line"), "reason")
        count = parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(good).alias("loaded"), F.count_if(~good).alias("rejected"))
        count = count.select(F.lit(name).alias("file"), "*")
        counts, rejected = (count, bad) if counts is None else (counts.unionByName(count), rejected.unionByName(bad))
    rejected.write.parquet(f"{out_dir}/rejected")
    return counts
