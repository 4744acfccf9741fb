"""Combinations of the elements of sorted, distinct arrays: pairs and triples.

A list of length d holds d(d-1)/2 pairs and about d^3/6 triples, so one long list (a hub's
friend list, a huge basket) must not be expanded inside a single task. The generators below
work in stages:

* a list is cut into blocks of ``block`` elements and one row is made per block pair
  (i <= j), holding only the two slices;
* rows of lists longer than one block are hash-repartitioned on (list, i, j), so the block
  pairs of one long list land on many tasks;
* each row then expands to at most ``block``^2 pairs with two nested generators, streamed
  row by row rather than built as one array.

Lists that fit in one block skip the repartition, so the common case adds no shuffle.
Inputs must be sorted ascending and distinct, which makes every pair come out as (a, b) with
a < b and every triple as (a, b, c) with a < b < c.

``grouped_pairs`` starts from (group, item) rows instead of arrays, for groups that only
exist after merging many rows (a user's friend lines): no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_frame, stored_frame

DEFAULT_BLOCK = 256


def spread_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count. Repartitioning to an explicit count keeps
    adaptive execution from merging the (small) block rows back into a few tasks before they
    expand into many pairs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _spread(df: DataFrame, big: F.Column, *keys: str) -> DataFrame:
    """Rows where ``big`` holds are hash-repartitioned on ``keys``; the rest stay in place.

    The keys include the row's own slice, so rows of one list spread even when the caller
    has no list identifier, and a retried task sees the same placement.
    """
    small_rows = df.filter(~big)
    big_rows = df.filter(big).repartition(spread_partitions(df), F.xxhash64(*[F.col(k) for k in keys]))
    return small_rows.unionByName(big_rows)


def sorted_pairs(df: DataFrame, col: str, keep: Sequence[str] = (), block: int = DEFAULT_BLOCK,
                 a: str = "a", b: str = "b") -> DataFrame:
    """Every 2-combination (a < b) of each row's sorted array, with the ``keep`` columns."""
    keep = list(keep)
    lists = df.select(*keep, F.col(col).alias("_xs")).filter(F.size("_xs") >= 2)
    lists = lists.withColumn("_nb", F.ceil(F.size("_xs") / F.lit(block)).cast("int"))
    blocks = (lists
              .withColumn("_bi", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
              .withColumn("_bj", F.explode(F.sequence(F.col("_bi"), F.col("_nb") - 1)))
              .select(*keep, "_nb", "_bi", "_bj",
                      F.slice("_xs", F.col("_bi") * block + 1, F.lit(block)).alias("_left"),
                      F.slice("_xs", F.col("_bj") * block + 1, F.lit(block)).alias("_right")))
    blocks = _spread(blocks, F.col("_nb") > 1, *keep, "_bi", "_bj", "_left", "_right")
    first = blocks.select(*keep, "_bi", "_bj", "_left", "_right",
                          F.posexplode("_left").alias("_i", a))
    partners = F.when(F.col("_bi") == F.col("_bj"),
                      F.slice("_left", F.col("_i") + 2, F.lit(block))).otherwise(F.col("_right"))
    return first.select(*keep, a, F.explode(partners).alias(b))


def sorted_triples(df: DataFrame, col: str, keep: Sequence[str] = (), spread_over: int = 64,
                   a: str = "a", b: str = "b", c: str = "c") -> DataFrame:
    """Every 3-combination (a < b < c) of each row's sorted array, with the ``keep`` columns.

    After the first element is chosen, rows of lists longer than ``spread_over`` are
    repartitioned, so one list's d^3/6 triples are produced by many tasks.
    """
    keep = list(keep)
    lists = df.select(*keep, F.col(col).alias("_xs")).filter(F.size("_xs") >= 3)
    first = lists.select(*keep, "_xs", F.posexplode("_xs").alias("_i", a))
    first = first.filter(F.col("_i") <= F.size("_xs") - 3)
    first = _spread(first, F.size("_xs") > spread_over, *keep, "_i", "_xs")
    second = first.select(*keep, "_xs", a,
                          F.posexplode(F.slice("_xs", F.col("_i") + 2, F.size("_xs"))).alias("_j", b),
                          (F.col("_i") + 2).alias("_base"))
    tail = F.slice("_xs", F.col("_base") + F.col("_j") + 1, F.size("_xs"))
    return second.select(*keep, a, b, F.explode(tail).alias(c))


def group_sizes(items: DataFrame, group: str) -> DataFrame:
    """(group, n): the number of rows of each group."""
    return items.groupBy(group).agg(F.count(F.lit(1)).alias("n"))


def sub_lists(items: DataFrame, group: str, item: str, block: int, sizes: DataFrame | None = None) -> DataFrame:
    """(group, _parts, _sub, _xs): each group cut by hash into short sorted lists.

    Rows are dealt out by group and sub-list before the lists are collected, so no group is in one task.
    Only groups longer than ``block`` have their sizes joined: they are few, so Spark can usually send them
    to the items instead of shuffling all items once more. ``sizes`` are the :func:`group_sizes`, if known.
    """
    items = items.filter(F.col(group).isNotNull())
    sizes = group_sizes(items, group) if sizes is None else sizes
    long_groups = stored_frame(sizes.select(group, F.ceil(F.col("n") / F.lit(block)).cast("int").alias("_long"))
                               .filter("_long > 1"), "long_groups")
    tagged = (items.join(long_groups, group, "left")
              .withColumn("_parts", F.coalesce("_long", F.lit(1)))
              .withColumn("_sub", F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")))
    return (tagged.repartition(spread_partitions(items), group, "_sub")
            .groupBy(group, "_parts", "_sub").agg(F.sort_array(F.collect_list(item)).alias("_xs")))


def grouped_pairs(df: DataFrame, group: str, item: str, block: int = DEFAULT_BLOCK,
                  a: str = "a", b: str = "b", distinct_rows: bool = False) -> DataFrame:
    """Every pair a < b of distinct items that share a group, from (group, item) rows."""
    return grouped_partners(df, group, item, block, a, "_rest", distinct_rows).select(group, a, F.explode("_rest").alias(b))


def grouped_partners(df: DataFrame, group: str, item: str, block: int = DEFAULT_BLOCK,
                     a: str = "a", rest: str = "rest", distinct_rows: bool = False,
                     sizes: DataFrame | None = None, subs: DataFrame | None = None) -> DataFrame:
    """The pairs of :func:`grouped_pairs` as one row for each item and block: (group, a, the items
    after it), which takes far less room in a shuffle than a row for each pair.

    Group sizes come from a partial aggregate. A group of n items is hashed into
    ceil(n / block) sub-lists, each collected as one short sorted array, and the sub-lists
    are checkpointed once. Block rows are then formed: one per sub-list (its inner pairs) and
    one per pair of sub-lists i < j of a large group, matched by an equi-join on
    (group, i, j) that holds exactly one row per side. Those are spread over an explicit number of
    partitions before they expand, so a hot group's pairs are produced by many tasks; single
    sub-lists are spread already. Pass ``distinct_rows`` when (group, item) rows are already unique, and their
    :func:`group_sizes` as ``sizes`` if they are known. Checkpointed ``subs`` are used instead of forming sub-lists.
    """
    if subs is None:
        items = df.select(group, item) if distinct_rows else df.select(group, item).distinct()
        subs = checkpoint_frame(sub_lists(items, group, item, block, sizes))
    inner = subs.select(group, F.col("_sub").alias("_i"), F.col("_sub").alias("_j"),
                        F.col("_xs").alias("_l"), F.lit(None).cast(subs.schema["_xs"].dataType).alias("_r"))
    multi = subs.filter(F.col("_parts") > 1)
    # Sub-list i meets every later sub-list j: the left copy is keyed (i, j) for each j > i,
    # the right copy (i, j) for each i < j, so every join key holds exactly one row per side.
    later = F.when(F.col("_sub") < F.col("_parts") - 1, F.sequence(F.col("_sub") + 1, F.col("_parts") - 1))
    earlier = F.when(F.col("_sub") > 0, F.sequence(F.lit(0), F.col("_sub") - 1))
    left = multi.select(group, F.col("_sub").alias("_i"), F.explode(later).alias("_j"), F.col("_xs").alias("_l"))
    right = multi.select(group, F.explode(earlier).alias("_i"), F.col("_sub").alias("_j"), F.col("_xs").alias("_r"))
    across = left.join(right, [group, "_i", "_j"]).select(group, "_i", "_j", "_l", "_r").repartition(
        spread_partitions(subs), F.xxhash64(F.col(group), F.col("_i"), F.col("_j")))
    blocks = inner.unionByName(across)
    # Two sub-lists meet in both orders, each time for the pairs whose smaller item is on the left.
    sides = F.when(F.col("_r").isNull(), F.array(F.struct(F.col("_l").alias("own"), F.col("_r").alias("other")))).otherwise(
        F.array(F.struct(F.col("_l").alias("own"), F.col("_r").alias("other")), F.struct(F.col("_r").alias("own"), F.col("_l").alias("other"))))
    first = blocks.select(group, F.inline(sides)).select(group, "own", "other", F.posexplode("own").alias("_p", a))
    partners = F.when(F.col("other").isNull(), F.slice("own", F.col("_p") + 2, F.size("own"))).otherwise(
        F.filter("other", lambda y: y > F.col(a)))
    return first.select(group, a, partners.alias(rest)).filter(F.size(rest) > 0)
