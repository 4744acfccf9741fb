"""Dividing an undirected graph into communities of high modularity, by moves in rounds.

Modularity compares the links inside communities with what random links between nodes of the same
degrees would give. Every node first stands alone. In each round a random half of the nodes may move,
all at once, to the neighbouring community where they gain most. When a level settles, each
community becomes one node of a coarser graph, whose nodes are moved in the same way. A further pass
starts again from single nodes, placed as the pass before left them.

A round is one Spark job over the links. Only three sums reach the driver: the modularity, from which
it knows the best round, and how many nodes want to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.session import stored_frame

ROUNDS = 30  # a level that still improves then is continued on the next one
SETTLED = 0.03  # share of nodes that may still want to move when a level ends
LEAST_GAIN = 3e-3  # of the modularity, in PATIENCE rounds
PATIENCE = 2


def observed(df: DataFrame, name: str, **sums) -> tuple[DataFrame, dict]:
    """Store ``df`` and return it with aggregates of it that were taken on the way."""
    seen = Observation()
    stored = stored_frame(df.observe(seen, *[column.alias(key) for key, column in sums.items()]), name)
    return stored, seen.get


def components(links: DataFrame) -> DataFrame:
    """(id, first): the smallest id that each id of ``links`` (a, b) is connected to.

    Each round takes the smallest first id among a node's neighbours, then that node's own, so long
    chains shorten by half.
    """
    both = stored_frame(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = stored_frame(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("first")), "first")
    while True:
        near = both.join(found, both["b"] == found["id"]).groupBy(F.col("a").alias("id")).agg(F.min("first").alias("near"))
        lower = found.join(near, "id").select("id", F.col("first").alias("old"), F.least("first", "near").alias("via"))
        jump = found.select(F.col("id").alias("via"), F.col("first").alias("next"))
        moved = lower.join(jump, "via").select("id", "old", F.least("via", "next").alias("first"))
        found, seen = observed(moved, "first", changed=F.count_if(F.col("first") != F.col("old")))
        found = found.select("id", "first")
        if not seen["changed"]:
            return found


def move_round(nodes: DataFrame, arcs: DataFrame, both_ends: float, number: int) -> tuple[DataFrame, dict]:
    """The nodes (id, k, inner, c) after one round of moves, with figures on the state before it.

    ``k`` is a node's degree, ``inner`` its part that stays inside the node, ``c`` its community;
    ``arcs`` (src, dst, w) hold every link in both directions, and ``both_ends`` is the sum of ``k``.
    """
    totals = nodes.groupBy("c").agg(F.sum("k").alias("total"))
    placed = nodes.join(totals, "c")
    towards = (arcs.join(placed.select(F.col("id").alias("dst"), F.col("c").alias("to"), F.col("total").alias("at")), "dst")
               .groupBy(F.col("src").alias("id"), "to").agg(F.sum("w").alias("w"), F.first("at").alias("at")))
    here = F.col("to") == F.col("c")
    gain = F.col("w") - F.col("k") * F.col("at") / both_ends
    # A node alone, or without a link into its own community, may still leave it.
    choices = placed.join(towards, "id", "left").groupBy("id", "k", "inner", "c", "total").agg(
        F.coalesce(F.max(F.when(here, F.col("w"))), F.lit(0.0)).alias("own"),
        F.max(F.when(~here, F.struct(gain.alias("gain"), (-F.col("to")).alias("to")))).alias("best"))
    stay = F.col("own") - F.col("k") * (F.col("total") - F.col("k")) / both_ends
    wants = F.coalesce(F.col("best.gain") > stay + 1e-9, F.lit(False))
    chosen = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(2)) == 0
    moved = choices.select("id", "k", "inner", F.when(wants & chosen, -F.col("best.to")).otherwise(F.col("c")).alias("c"),
                           wants.alias("wants"), "own", "total")
    after, seen = observed(moved, "moves", wants=F.count_if("wants"), nodes=F.count(F.lit(1)),
                           inside=F.sum(F.col("own") + F.col("inner")), squares=F.sum(F.col("k") * F.col("total")))
    return after.select("id", "k", "inner", "c"), seen


def settle_level(nodes: DataFrame, arcs: DataFrame, both_ends: float, number: int) -> tuple[DataFrame, float, int]:
    """Move nodes until few want to or nothing is gained: the best state, its modularity, the next round's number."""
    best, highest, idle = nodes, float("-inf"), 0
    for _ in range(ROUNDS):
        after, seen = move_round(nodes, arcs, both_ends, number)
        number += 1
        value = seen["inside"] / both_ends - seen["squares"] / both_ends**2
        idle = 0 if value > highest + LEAST_GAIN * abs(value) else idle + 1
        if value > highest:
            best, highest = nodes, value
        if idle >= PATIENCE or seen["wants"] <= SETTLED * seen["nodes"]:
            break
        nodes = after
    return best, highest, number


def coarser(nodes: DataFrame, arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each community as one node, and the links between them."""
    of = nodes.select("id", "c")
    joined = stored_frame(arcs.join(of.toDF("src", "from"), "src").join(of.toDF("dst", "to"), "dst")
                          .groupBy("from", "to").agg(F.sum("w").alias("w")), "arcs")
    inner = joined.where(F.col("from") == F.col("to")).select(F.col("from").alias("c"), F.col("w").alias("more"))
    merged = (nodes.groupBy("c").agg(F.sum("k").alias("k"), F.sum("inner").alias("inner")).join(inner, "c", "left")
              .select(F.col("c").alias("id"), "k", (F.col("inner") + F.coalesce("more", F.lit(0.0))).alias("inner"), "c"))
    return stored_frame(merged, "nodes"), joined.where(F.col("from") != F.col("to")).toDF("src", "dst", "w")


def communities(edges: DataFrame, passes: int = 2) -> DataFrame:
    """(id, community) for every id of ``edges`` (a, b), which holds each link once and no loops.

    ``community`` is the smallest id in the same community. Every community is connected: what a move
    has cut off is split off at the end, which only raises the modularity.
    """
    arcs = stored_frame(edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1.0).alias("w")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), F.lit(1.0).alias("w"))))), "arcs")
    single = stored_frame(arcs.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k")).withColumn("inner", F.lit(0.0)), "nodes")
    both_ends = single.agg(F.sum("k")).first()[0]
    if not both_ends:
        return single.select("id", F.col("id").alias("community"))
    member, highest, number = single.select("id", F.col("id").alias("c")), float("-inf"), 0
    for _ in range(passes):
        nodes = start = single.join(member, "id")
        links = arcs
        now, value = member, highest
        while True:
            moved, reached, number = settle_level(nodes, links, both_ends, number)
            if moved is nodes:
                break
            first, value = nodes is start, reached
            now = moved.select("id", "c") if first else stored_frame(
                now.withColumnRenamed("c", "at").join(moved.select(F.col("id").alias("at"), "c"), "at").select("id", "c"), "members")
            nodes, links = coarser(moved, links)
        if value <= highest:
            break
        member, highest = now, value
    inside = (edges.join(member.toDF("a", "ca"), "a").join(member.toDF("b", "cb"), "b").where("ca = cb").select("a", "b"))
    return (member.select("id").join(components(inside), "id", "left")
            .select("id", F.coalesce("first", "id").alias("community")))
