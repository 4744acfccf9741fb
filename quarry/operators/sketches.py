"""One-pass, small-memory frequency estimates: lossy counting (Manku and Motwani, 2002).

Each row is a transaction holding a set of items (a basket, or a single key). A task reads its
partition once, batch by batch, cutting the rows into buckets of ceil(1/epsilon) transactions.
It keeps (item, f, delta) entries: f counts the item since the entry was made, and delta bounds
what was missed before. At the end of bucket b, entries with f + delta <= b are dropped. Every
kept f undercounts by at most epsilon times the partition's transactions, and an item that was
dropped occurred at most that often, so memory stays near (1/epsilon) log(epsilon N) entries.

The partitions' summaries are added per item with an ordinary aggregate. Undercounts add up to
at most epsilon * N over all N transactions, so for every item

    true count - epsilon * N  <=  estimate  <=  true count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def _partition_summary(epsilon: float):
    width = math.ceil(1.0 / epsilon)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pd.DataFrame({"f": [], "delta": []}, index=pd.Index([], dtype=object), dtype="int64")
        seen = 0
        for batch in batches:
            lists = batch.column(0)
            pos = 0
            while pos < len(lists):
                bucket = seen // width
                take = min(len(lists) - pos, width - seen % width)
                counts = lists.slice(pos, take).flatten().value_counts()
                new = pd.DataFrame({"f": counts.field("counts").to_numpy(), "delta": bucket},
                                   index=counts.field("values").to_pandas().astype(object))
                new.loc[new.index.isin(kept.index), "delta"] = 0
                kept = kept.add(new, fill_value=0).astype("int64")
                pos += take
                seen += take
                if seen % width == 0:
                    kept = kept[kept["f"] + kept["delta"] > bucket + 1]
        yield pa.record_batch([pa.array(kept.index, pa.string()), pa.array(kept["f"], pa.int64())], names=["item", "f"])

    return summarise


def lossy_counts(transactions: DataFrame, items_col: str, epsilon: float) -> DataFrame:
    """(item, estimate) for every item some partition kept; see the module notes for bounds.

    Null items are not counted, and an item repeated in one transaction counts once.
    """
    ship_package(transactions.sparkSession)
    items = F.array_compact(F.array_distinct(F.col(items_col).cast("array<string>")))
    partial = transactions.select(items.alias("items")).mapInArrow(_partition_summary(epsilon), "item string, f long")
    return partial.groupBy("item").agg(F.sum("f").alias("estimate"))
