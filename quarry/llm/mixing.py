"""Mixing sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.tables import read_table

SLICE_BITS = 51  # the leading 12 of a 63-bit position number a slice of an epoch

#: A document's place in the tree, as SQL. A domain is the name of a source without its number.
LEVELS = {"domain": "regexp_extract(source, '^([^0-9]*)', 1)", "lang": "lang", "source": "source"}

TARGET_WEIGHTS = {"lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``quota``: each parent's ``budget`` dealt to its children by ``weight``, up to ``capacity``.

    What a child can't take goes to its siblings by their weights. With children in the order of
    capacity per weight, those before the first unfilled one are full; it sets the level for the rest.
    """
    by_need = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    open_level = F.when(F.col("capacity") > F.col("weight") * F.col("_level"), F.col("_level"))
    own = F.coalesce(F.max(open_level).over(Window.partitionBy(*parent)) * F.col("weight"), F.col("capacity"))
    return (nodes.withColumn("_level", level)
            .withColumn("quota", F.greatest(F.lit(0.0), F.least("capacity", own))).drop("_level"))


def leaf_quotas(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """(levels, tokens, capacity, quota) of each leaf, from the root down.

    A node's budget is fixed before its children's, so a shortage is met by siblings first and
    reaches the ancestors only when a whole subtree is used up.
    """
    given = leaves.withColumn("quota", F.lit(float(budget)))
    for depth, name in enumerate(levels, 1):
        parent, path = levels[: depth - 1], levels[:depth]
        weight, listed = F.lit(1.0), weights.get(name, {})
        if listed:
            table = F.create_map(*[F.lit(x) for value, w in listed.items() for x in (value, float(w))])
            weight = F.coalesce(F.element_at(table, F.col(name)), weight)
        nodes = (given.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first("quota").alias("budget"))
                 .withColumn("weight", weight).withColumn("node", F.col(name)).where("weight > 0"))
        dealt = share_out(nodes, parent or [F.lit(0)]).select(*path, "quota")
        given = given.drop("quota").join(dealt, path)
    return given


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: float | None = None,
                max_epochs: int = 4, seed: int = 5, levels: Mapping[str, str] = LEVELS) -> DataFrame:
    """Draw documents until each leaf of the tree ``levels`` holds its share of ``budget`` words.

    ``weights`` gives, by level, the weight of a value among its siblings; others weigh 1, and a
    weight of 0 leaves a subtree out. Without ``budget`` as many words are drawn as there are.
    A leaf gives at most ``max_epochs`` times its words.

    Returns the rows of ``docs`` with ``n_words`` and ``epoch``: whole epochs first, then the prefix
    of one more, in an order seeded for that epoch, that fits what is left of the quota. Rows with
    the same doc_id are kept or left together. Null level values form a leaf named "". Documents
    without words come with whole epochs and prefixes of their leaf and cost nothing. Columns named
    like the added ones are replaced.
    """
    spark = docs.sparkSession
    names = [f"_{x}" for x in levels]
    kept = [c for c in docs.columns if c not in ("n_words", "epoch")]
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    docs = docs.withColumns({f"_{k}": F.coalesce(F.expr(v).cast("string"), F.lit("")) for k, v in levels.items()}).withColumn("n_words", n_words)

    def settle(df: DataFrame) -> DataFrame:
        """A row for each leaf, written so that Spark plans the joins with documents by its real size."""
        folder = fresh_dir(spark, "mixing")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    leaves = settle(docs.groupBy(*names).agg(F.sum("n_words").cast("double").alias("tokens")))
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens") + 1e-9)).otherwise(0)
    quotas = settle(leaf_quotas(leaves, names, {f"_{k}": v for k, v in weights.items()}, budget).withColumn("whole", whole.cast("int"))
                    .withColumn("rest", F.greatest(F.lit(0.0), F.col("quota") - F.col("whole") * F.col("tokens")))
                    .select(*names, "whole", "rest"))

    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), "whole"), 1)
    placed = docs.join(quotas, names).withColumn("_place", place)
    # The slice of the last epoch in which a leaf's quota ends, then the last place within it.
    slices = (placed.where("rest > 0").groupBy(*names, F.shiftright("_place", SLICE_BITS).alias("_slice"))
              .agg(F.sum("n_words").alias("n"), F.first("rest").alias("rest")))
    so_far = F.sum("n").over(Window.partitionBy(*names).orderBy("_slice"))
    ends = settle(slices.withColumn("_so_far", so_far).where("_so_far > rest").groupBy(*names)
                  .agg(F.min(F.struct("_slice", (F.col("rest") - F.col("_so_far") + F.col("n")).alias("left"))).alias("end"))
                  .select(*names, "end.*"))
    last = placed.select(*names, "_place", "n_words").join(ends, names).where(F.shiftright("_place", SLICE_BITS) == F.col("_slice"))
    used = F.sum("n_words").over(Window.partitionBy(*names).orderBy("_place"))
    fits = last.withColumn("_used", used).where("_used <= left").groupBy(*names).agg(F.max("_place").alias("_fit"))
    cuts = settle(quotas.join(ends, names, "left").join(fits, names, "left")
                  .withColumn("_cut", F.coalesce("_fit", F.shiftleft("_slice", SLICE_BITS) - 1, F.lit(-1)))
                  .select(*names, "whole", "_cut"))
    epochs = F.col("whole") + (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), "whole"), 1) <= F.col("_cut")).cast("int")
    drawn = docs.join(cuts, names).where(epochs > 0)
    return drawn.select(*kept, "n_words", F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to the language weights, sources alike within each: id, words and epoch."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix_sources(docs, TARGET_WEIGHTS).select("doc_id", "lang", "source", "n_words", "epoch")
