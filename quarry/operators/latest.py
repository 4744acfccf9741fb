"""Choosing the latest version of each request.

A request can be exported several times: later re-exports carry a newer resolution time,
closing time or status, and some rows are exact copies. The version kept for a key is the one
with the latest ``resolution_action_updated_date``, then the latest ``closed_date`` (unparsable
or missing times count as earliest), then the greatest listed columns compared as text with
null lowest. That is a total order, so the choice never depends on row order or batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import request_time

# Columns of the request table kept by the upsert, in the order used to break remaining ties.
LATEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "status", "agency", "complaint_type", "borough",
    "resolution_action_updated_date",
]

_TIE_COLUMNS = LATEST_COLUMNS[1:]


def version_order(prefix: str = "") -> Column:
    """A struct whose ordering ranks versions: greater means newer.

    Spark orders struct fields with null below any value, which gives "null earliest" and
    "null lowest" without extra flags.
    """
    return F.struct(
        request_time(F.col(prefix + "resolution_action_updated_date")).alias("updated_at"),
        request_time(F.col(prefix + "closed_date")).alias("closed_at"),
        *[F.col(prefix + c).alias(c) for c in _TIE_COLUMNS],
    )


def latest_requests(df: DataFrame) -> DataFrame:
    """One row per ``unique_key``: its newest version, in the listed columns.

    ``max`` over the version struct is associative, so the aggregate combines map-side; no
    sort or window over a key's versions is needed and a key with many copies is harmless.
    """
    best = F.max(version_order()).alias("v")
    return df.groupBy("unique_key").agg(best).select("unique_key", *[F.col(f"v.{c}").alias(c) for c in _TIE_COLUMNS])


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: the newest version per key across the current table and a batch of updates.

    Merging by a maximum is idempotent and order-free, so applying the same batch twice or
    in another split gives the same table.
    """
    cols = LATEST_COLUMNS
    return latest_requests(current.select(*cols).unionByName(updates.select(*cols)))
