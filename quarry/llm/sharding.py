"""Dealing documents to shards of about equal size, copies together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.places import numbered
from quarry.session import stored_frame
from quarry.sources.tables import read_table

#: A group of copies is scheduled by itself from this share of all bytes on; smaller groups are
#: bundled by hash. So at most twice as many items are scheduled, whatever the corpus.
ITEMS = 1 << 14


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """A shard for each (item, size): the largest item first, always to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    out = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        out[item] = shard
    return out


def deal_to_shards(docs: DataFrame, shards: int = 16, text: str = "text", order: str = "doc_id") -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``size``, ``shard`` and ``slot`` (columns so named are replaced).

    ``size`` is the text's UTF-8 bytes plus one. Rows with equal texts share a shard, null and empty
    texts alike. Shards differ by about 1/16384 of all bytes at most, unless a group of copies is larger than
    a shard should be. ``slot`` numbers the rows of a shard from 0 by ``order``, nulls first; ties
    keep their stored order. Texts of any length count whole; an empty table gives no rows.

    Texts are told apart by a 64-bit hash. Two different texts with the same one would only stay together.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (text, "size", "shard", "slot")]
    rows = docs.select(*kept, (F.octet_length(content) + 1).cast("long").alias("size"), F.xxhash64(content).alias("_copies"))
    groups = stored_frame(rows.groupBy("_copies").agg(F.sum("size").alias("size")), "copies")
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("_copies", F.lit(ITEMS))
    large = F.col("size") >= total / ITEMS
    alone = groups.where(large).select(F.col("_copies").alias("item"), "size")
    bundles = groups.where(~large).groupBy(bundle.alias("item")).agg(F.sum("size").alias("size"))
    items = [((False, r["item"]), r["size"]) for r in bundles.collect()] + [((True, r["item"]), r["size"]) for r in alone.collect()]
    dealt = longest_first(items, shards)
    own, other = ([(item, shard) for (single, item), shard in dealt.items() if single == which] for which in (True, False))
    # Both tables are broadcast: they have no more than ITEMS rows each.
    placed = (rows.join(F.broadcast(spark.createDataFrame(own, "_copies long, _own int")), "_copies", "left")
              .withColumn("_bundle", bundle)
              .join(F.broadcast(spark.createDataFrame(other, "_bundle long, _other int")), "_bundle", "left")
              .select(*kept, "size", F.coalesce("_own", "_other").alias("shard")))
    return numbered(placed, "shard", [order], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 16 of about equal bytes, and its slot there, with a checksum of its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    dealt = deal_to_shards(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
