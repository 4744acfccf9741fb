"""A Merkle manifest of a table: one digest for all rows, and for each row the proof that it is part of it.

The rows of each group (a language, say) form a binary tree of SHA-256 digests in key order, and the
roots of the groups form one more tree above them. Digests are hashed as lower-case hex text.

Proofs come from pointer jumping: every node first knows its sibling, that is one step towards the
root. Then each round joins the nodes to those at the end of their steps and appends what these know,
so the distance doubles and a tree of any height needs only as many rounds as its height has bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.places import numbered
from quarry.session import stored_frame

#: Levels of a tree that are built at once from 2**BLOCK neighbouring nodes.
BLOCK = 6

#: A step of a path: one byte that tells the side of the sibling, then its digest (zeros if there is none).
STEP = 33
RIGHT, LEFT, ALONE = "00", "01", "02"


def sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*fields: Column) -> Column:
    """Digest of a row: of each field its length in UTF-8 bytes, a colon and its text, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return sha(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def siblings(path: Column) -> Column:
    """The hex digests of the siblings on ``path``, from the leaf to the root, as one text."""
    return F.regexp_replace(hex_text(path), f"{ALONE}.{{64}}|..(.{{64}})", "$1")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` (hex text) leads to along ``path``."""

    def step(below: Column, i: Column) -> Column:
        here = hex_text(F.substring(path, i * STEP + 1, F.lit(STEP)))
        side, other = F.substring(here, 1, 2), F.substring(here, 3, 64)
        return sha(F.concat(F.when(side == LEFT, other).otherwise(""), below, F.when(side == RIGHT, other).otherwise("")))

    steps = F.sequence(F.lit(0), (F.length(path) / STEP).cast("int") - 1)
    return F.when(F.length(path) == 0, leaf).otherwise(F.aggregate(steps, leaf, step))


def build(leaves: DataFrame, heights: DataFrame, tallest: int) -> tuple[DataFrame, DataFrame]:
    """The nodes below the roots, each with the step to its sibling, and the roots.

    ``leaves`` has (tree, place, digest, kept); the nodes have (tree, level, place, path, kept), where
    ``kept`` is null above the leaves.
    """
    nodes, steps, roots = leaves, None, None
    nothing = F.lit(None).cast(leaves.schema["kept"].dataType)
    for base in range(0, max(1, tallest), BLOCK):
        run = F.sort_array(F.collect_list(F.struct("place", "digest", "kept")))
        to_build = F.least(F.lit(BLOCK), F.col("height") - base)

        def above(levels: Column, _: Column) -> Column:
            last = F.element_at(levels, -1)
            both = lambda i: sha(F.concat(hex_text(F.get(last, 2 * i)), F.coalesce(hex_text(F.get(last, 2 * i + 1)), F.lit(""))))
            pairs = F.sequence(F.lit(0), ((F.size(last) - 1) / 2).cast("int"))
            return F.concat(levels, F.array(F.transform(pairs, lambda i: F.unhex(both(i)))))

        blocks = (nodes.join(heights, "tree").groupBy("tree", "height", F.shiftright("place", BLOCK).alias("block")).agg(run.alias("run"))
                  .withColumn("levels", F.array(F.col("run.digest"))).withColumn("to_build", to_build)
                  .withColumn("levels", F.when(F.col("to_build") == 0, F.col("levels"))
                              .otherwise(F.aggregate(F.sequence(F.lit(1), "to_build"), F.col("levels"), above))))
        blocks = stored_frame(blocks.select("tree", "height", "block", "to_build", "levels", F.col("run.kept").alias("kept")), "tree-blocks")

        def step(digest: Column, i: Column) -> Column:
            other = F.get("digests", i.bitwiseXOR(F.lit(1)))
            side = F.when(other.isNull(), ALONE).when(i % 2 == 0, RIGHT).otherwise(LEFT)
            path = F.when(F.col("height") == 0, F.unhex(F.lit(""))).otherwise(
                F.concat(F.unhex(side), F.coalesce(other, F.unhex(F.lit("0" * 64)))))
            return F.struct(i.cast("long").alias("at"), path.alias("path"),
                            F.when(F.col("up") == 0, F.get("kept", i)).otherwise(nothing).alias("kept"))

        levels = F.slice("levels", F.lit(1), F.greatest(F.lit(1), F.col("to_build")))
        found = (blocks.select("tree", "height", "block", "kept", F.posexplode(levels).alias("up", "digests"))
                 .select("tree", "block", "up", F.inline(F.transform("digests", step)))
                 .select("tree", (F.col("up") + base).alias("level"),
                         (F.col("block") * F.expr(f"shiftleft(1L, {BLOCK} - up)") + F.col("at")).alias("place"), "path", "kept"))
        top = F.get(F.element_at("levels", -1), F.lit(0))
        highest = blocks.where(F.col("height") == base + F.col("to_build")).select("tree", top.alias("digest"))
        steps = found if steps is None else steps.unionByName(found)
        roots = highest if roots is None else roots.unionByName(highest)
        nodes = blocks.where(F.col("height") > base + F.col("to_build")).select(
            "tree", F.col("block").alias("place"), top.alias("digest"), nothing.alias("kept"))
    return steps, roots


def lengthen(near: DataFrame, far: DataFrame, reach: int) -> DataFrame:
    """Append to each path of ``near``, which covers ``reach`` levels, that of the node where it ends."""
    ends = far.select("tree", (F.col("level") - reach).alias("level"), F.col("place").alias("_end"), F.col("path").alias("_more"))
    return (near.withColumn("_end", F.shiftright("place", min(reach, 63))).join(ends, ["tree", "level", "_end"], "left")
            .withColumn("path", F.concat("path", F.coalesce("_more", F.unhex(F.lit("")))))
            .select("tree", "level", "place", "path", "kept"))


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tree, path, kept) of every leaf, its path reaching the root of its tree, and (tree, digest) of the roots.

    Only nodes on levels that are multiples of the distance covered are needed in the next round, so
    the inner nodes shrink to the square root in each. Those at the end of many paths are few.
    """
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    heights = stored_frame(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).select("tree", height.alias("height")), "heights")
    tallest = heights.agg(F.max("height")).first()[0] or 0
    steps, roots = build(leaves, heights, tallest)
    low, inner, reach = steps.where("level = 0"), steps.where("level > 0"), 1
    while reach < tallest:
        odd = F.col("level").bitwiseAND(F.lit(reach)) != 0
        far = inner.where(odd)
        low = lengthen(low, far.where(F.col("level") == reach), reach)
        inner = stored_frame(lengthen(inner.where(~odd), far, reach), "paths")
        reach *= 2
    return low.select("tree", "path", "kept"), roots


def merkle_manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "lang",
                    keep: Sequence[str] = ()) -> DataFrame:
    """(``key``, ``keep``, leaf, subroot, root, path) for every row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``. The leaves of a group ascend by ``key``; every two
    neighbours give the digest above them, a last one without neighbour alone, until one is left: the
    ``subroot``. The subroots, ordered by group, give ``root`` in the same way. ``path`` holds the
    siblings from leaf to root (see :func:`siblings` and :func:`folded`); a single row has an empty one.

    Null keys and a null group come first. Rows with the same key are ordered by their digests; equal
    rows are separate leaves. Null fields differ from empty ones, texts of any length are hashed whole,
    and an empty table gives no rows. Columns that are not named play no part, whatever their names;
    ``keep`` may not repeat a name of the result.
    """
    kept = F.struct(F.col(key).alias("_key"), *[F.col(c) for c in keep], F.unhex(row_digest(*[F.col(f) for f in fields])).alias("_leaf"))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), kept.alias("kept")).select(
        "tree", "kept", F.col("kept._key").alias("key"), F.col("kept._leaf").alias("digest"))
    low, subroots = prove(numbered(leaves, "tree", ["key", "digest"], "place"))
    subroots = stored_frame(subroots, "subroots")
    above = subroots.select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("of"), "digest").alias("kept"), "digest")
    high, root = prove(numbered(above.withColumn("of", F.col("kept.of")), "tree", ["of"], "place"))
    ends = stored_frame(high.join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("kept.of").alias("tree"), F.col("kept.digest").alias("subroot"), "root", F.col("path").alias("upper")), "ends")
    return low.join(ends, "tree").select(
        F.col("kept._key").alias(key), *[F.col("kept")[c].alias(c) for c in keep], hex_text(F.col("kept._leaf")).alias("leaf"),
        hex_text(F.col("subroot")).alias("subroot"), hex_text(F.col("root")).alias("root"), F.concat("path", "upper").alias("path"))
