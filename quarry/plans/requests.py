"""Service-request reports: how often each complaint type, agency and borough occurs.

Each job reads only the columns it needs from the request table; Catalyst prunes the other
38 text columns at the Parquet scan. The SQL constants state the same results for DuckDB over
a view named ``service_requests`` and are used by the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import frequency as fq
from quarry.operators.backlog import backlog
from quarry.operators.latest import LATEST_COLUMNS, latest_requests, merge_latest
from quarry.functions.dates import request_time, seconds_between
from quarry.session import fresh_dir
from quarry.sources import jdbc, snapshots
from quarry.sources.exports import NULL_MARKS, REQUEST_NUMBERS, REQUEST_TIMES, null_if_empty, read_request_export, typed_requests
from quarry.sources.files import write_csv
from quarry.sources.tables import REQUEST_COLUMNS, service_requests

EXTRACT_COLUMNS = ["unique_key", "agency_name", "complaint_type", "borough"]
# An embedded, in-memory Derby database (shipped with Spark) used when no database URL is
# given; it lives inside the Spark driver's JVM, so it suits local-mode runs only.
EMBEDDED_DATABASE_URL = "jdbc:derby:memory:quarry;create=true"
DATABASE_TABLE = "SERVICE_REQUESTS"
APPROX_EPSILON = 0.001


def complaint_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per complaint type; null is one group."""
    return fq.value_counts(service_requests(spark, data_dir), "complaint_type")


def borough_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (borough, complaint type); null is a value in both columns."""
    return fq.group_value_counts(service_requests(spark, data_dir), "borough", "complaint_type")


def _top(spark: SparkSession, data_dir: str, key: str, nulls: str, k: int = 10) -> DataFrame:
    counts = fq.value_counts(service_requests(spark, data_dir), key, nulls=nulls)
    return fq.top_k(counts, key, k)


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types, null counted as a group."""
    return _top(spark, data_dir, "complaint_type", "keep")


def top_complaint_types_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types among requests that have one."""
    return _top(spark, data_dir, "complaint_type", "drop")


def top_complaint_types_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types; the null group is listed with a count of 0."""
    return _top(spark, data_dir, "complaint_type", "zero")


def top_agencies_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest agencies by name, null counted as a group."""
    return _top(spark, data_dir, "agency_name", "keep")


def top_agencies_by_name_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest agencies by name among requests that name one."""
    return _top(spark, data_dir, "agency_name", "drop")


def top_agencies_by_name_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest agencies by name; the null group is listed with a count of 0."""
    return _top(spark, data_dir, "agency_name", "zero")


def top_agencies_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest agencies by short code, null counted as a group."""
    return _top(spark, data_dir, "agency", "keep")


def top_complaint_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent complaint type of every borough value, null included on both sides."""
    counts = fq.group_value_counts(service_requests(spark, data_dir), "borough", "complaint_type")
    return fq.top_value_per_group(counts, "borough", "complaint_type")


def top_complaint_per_borough_nonnull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent complaint type per named borough, counting requests by key."""
    counts = fq.group_value_counts(service_requests(spark, data_dir), "borough", "complaint_type",
                                   nulls="drop", group_nulls="drop", count_col="unique_key")
    return fq.top_value_per_group(counts, "borough", "complaint_type")


def top_complaint_per_borough_null_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top complaint type per borough value when a null complaint type scores zero."""
    counts = fq.group_value_counts(service_requests(spark, data_dir), "borough", "complaint_type",
                                   nulls="zero")
    return fq.top_value_per_group(counts, "borough", "complaint_type")


def top_complaint_types_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types, each request counted once in its latest version."""
    latest = latest_requests(service_requests(spark, data_dir))
    return fq.top_k(fq.value_counts(latest, "complaint_type"), "complaint_type", 10)


def load_request_export(spark: SparkSession, csv_path: str, table: str, multiline: bool = False) -> DataFrame:
    """Replace the request table with every row of a CSV export (41 text columns, header).

    Repeated rows and keys are kept. The table is a new version under ``table``; the result
    is that version read back.
    """
    return snapshots.replace(read_request_export(spark, csv_path, multiline), table)


def load_typed_requests(rows: DataFrame, table: str, quarantine_dir: str) -> DataFrame:
    """Replace the typed request table with ``rows`` (all text, as :func:`read_request_export` gives them).

    The rows are read once: the table keeps each row's unreadable cells in a further column, from which
    they are copied to ``quarantine_dir`` as (unique_key, column, text). Returns the 41 typed columns.
    """
    loaded = snapshots.replace(typed_requests(rows), table)
    loaded.select("unique_key", F.inline("unreadable")).write.parquet(quarantine_dir)
    return loaded.select(*REQUEST_COLUMNS)


def typed_service_requests(spark: SparkSession, data_dir: str, table: str | None = None,
                           quarantine_dir: str | None = None) -> DataFrame:
    """The request table with typed times and coordinates; missing-value marks are null, unreadable
    cells go to quarantine."""
    return load_typed_requests(service_requests(spark, data_dir), table or fresh_dir(spark, "typed_requests"),
                               quarantine_dir or fresh_dir(spark, "unreadable_cells"))


def extract_request_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four-column extract (key, agency name, complaint type, borough), written as a CSV
    folder with a header; values are written exactly, blanks included."""
    extract = service_requests(spark, data_dir).select(*EXTRACT_COLUMNS)
    write_csv(extract, out_dir or fresh_dir(spark, "request_extract"))
    return extract


def apply_request_updates(updates: DataFrame, table: str) -> int:
    """Upsert a batch of request rows into the request table; returns the version written.

    The merge keeps the newest version of each key over the table and the batch, so a batch
    applied twice, or split differently, leaves the same table.
    """
    spark = updates.sparkSession
    current = snapshots.latest(spark, table)
    version = 0 if current is None else current + 1
    empty = spark.createDataFrame([], updates.select(*LATEST_COLUMNS).schema)
    snapshots.upsert(updates.select(*LATEST_COLUMNS), table, version, empty, merge_latest)
    return version


def merge_request_updates(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The request table after upserting the export: one row per key, newest version."""
    table = table or fresh_dir(spark, "request_table")
    apply_request_updates(service_requests(spark, data_dir), table)
    return snapshots.read(spark, table)


def database_request_counts(spark: SparkSession, data_dir: str, url: str = EMBEDDED_DATABASE_URL,
                            table: str = DATABASE_TABLE, reads: int = 8) -> DataFrame:
    """Top complaint types answered from a database table that the request rows replace.

    The load drops and recreates the table and inserts every row (empty text as null); the
    table is read back by ``reads`` parallel queries over ranges of the request number, and the
    counting runs on Spark.
    """
    rows = null_if_empty(service_requests(spark, data_dir))
    longest = rows.agg(F.max(F.length("unique_key"))).first()[0] or 1
    jdbc.replace_table(rows, url, table, column_types=f"unique_key VARCHAR({longest})")
    ranges = jdbc.key_ranges("unique_key", jdbc.digit_bounds(rows, "unique_key", reads))
    back = jdbc.read_partitioned(spark, url, table, ranges)
    return fq.top_k(fq.value_counts(back, "complaint_type"), "complaint_type", 10)


def approx_top_complaint_types(spark: SparkSession, data_dir: str, epsilon: float = APPROX_EPSILON,
                               k: int = 10) -> DataFrame:
    """The ten most frequent complaint types (null a group) from a one-pass frequency sketch.

    The sketch tracks enough types that a count is off by at most epsilon times the row count, so
    every type more than 2 epsilon N above the true tenth count is listed and none more than that
    below it.
    """
    tracked = max(k, math.ceil(4 / epsilon))
    top = service_requests(spark, data_dir).agg(F.expr(f"approx_top_k(complaint_type, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("complaint_type"), F.col("count").alias("ct"))


def complaint_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long requests of each complaint type stay open: closed requests, mean and maximum
    hours from creation to closing, each request counted once in its latest version.

    Requests whose times do not parse, or that close before they open, are left out.
    """
    latest = latest_requests(service_requests(spark, data_dir))
    hours = seconds_between(request_time("created_date"), request_time("closed_date")) / 3600.0
    closed = latest.select("complaint_type", hours.alias("hours")).filter(F.col("hours") >= 0)
    return closed.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("closed_requests"), F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"))


PERCENTILE_ACCURACY = 10_000


def complaint_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per complaint type, each
    request once in its latest version.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so no group's values
    are gathered in one place; with accuracy 10,000 the returned value's rank is within
    0.01% of the group's size from the exact one.
    """
    latest = latest_requests(service_requests(spark, data_dir))
    hours = seconds_between(request_time("created_date"), request_time("closed_date")) / 3600.0
    closed = latest.select("complaint_type", hours.alias("hours")).filter(F.col("hours") >= 0)
    q = F.percentile_approx("hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (closed.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("closed_requests"), q.alias("_q"))
            .select("complaint_type", "closed_requests", F.col("_q")[0].alias("median_hours"),
                    F.col("_q")[1].alias("p90_hours")))


def borough_monthly_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per borough and month of creation ("YYYY-MM"), each request once in its latest
    version; null borough and unparseable creation times are groups of their own."""
    latest = latest_requests(service_requests(spark, data_dir))
    month = F.date_format(request_time("created_date"), "yyyy-MM")
    return latest.groupBy("borough", month.alias("month")).agg(F.count(F.lit(1)).alias("requests"))


def open_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every agency's requests still open at the end of each month, each request in its latest version."""
    return backlog(latest_requests(service_requests(spark, data_dir)), "agency", request_time("created_date"),
                   request_time("closed_date"))


# DuckDB statements of the same results.

COMPLAINT_TYPE_COUNTS_SQL = """
SELECT complaint_type, count(*) AS ct FROM service_requests GROUP BY complaint_type
"""

BOROUGH_COMPLAINT_COUNTS_SQL = """
SELECT borough, complaint_type, count(*) AS ct FROM service_requests GROUP BY borough, complaint_type
"""

TOP_COMPLAINT_TYPES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
         complaint_type, ct
  FROM (SELECT complaint_type, count(*) AS ct FROM service_requests GROUP BY complaint_type)
) WHERE rank <= 10
"""

TOP_COMPLAINT_TYPES_NONNULL_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, complaint_type ASC) AS INTEGER) AS rank,
         complaint_type, ct
  FROM (SELECT complaint_type, count(*) AS ct FROM service_requests
        WHERE complaint_type IS NOT NULL GROUP BY complaint_type)
) WHERE rank <= 10
"""

TOP_COMPLAINT_TYPES_NULL_ZERO_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
         complaint_type, ct
  FROM (SELECT complaint_type, count(complaint_type) AS ct FROM service_requests GROUP BY complaint_type)
) WHERE rank <= 10
"""

TOP_AGENCIES_BY_NAME_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, agency_name ASC NULLS LAST) AS INTEGER) AS rank,
         agency_name, ct
  FROM (SELECT agency_name, count(*) AS ct FROM service_requests GROUP BY agency_name)
) WHERE rank <= 10
"""

TOP_AGENCIES_BY_NAME_NONNULL_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, agency_name ASC) AS INTEGER) AS rank,
         agency_name, ct
  FROM (SELECT agency_name, count(*) AS ct FROM service_requests
        WHERE agency_name IS NOT NULL GROUP BY agency_name)
) WHERE rank <= 10
"""

TOP_AGENCIES_BY_NAME_NULL_ZERO_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, agency_name ASC NULLS LAST) AS INTEGER) AS rank,
         agency_name, ct
  FROM (SELECT agency_name, count(agency_name) AS ct FROM service_requests GROUP BY agency_name)
) WHERE rank <= 10
"""

TOP_AGENCIES_BY_CODE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, agency ASC NULLS LAST) AS INTEGER) AS rank,
         agency, ct
  FROM (SELECT agency, count(*) AS ct FROM service_requests GROUP BY agency)
) WHERE rank <= 10
"""

TOP_COMPLAINT_PER_BOROUGH_SQL = """
SELECT borough, complaint_type, ct FROM (
  SELECT borough, complaint_type, ct,
         row_number() OVER (PARTITION BY borough ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS rn
  FROM (SELECT borough, complaint_type, count(*) AS ct FROM service_requests
        GROUP BY borough, complaint_type)
) WHERE rn = 1
"""

TOP_COMPLAINT_PER_BOROUGH_NONNULL_SQL = """
SELECT borough, complaint_type, ct FROM (
  SELECT borough, complaint_type, ct,
         row_number() OVER (PARTITION BY borough ORDER BY ct DESC, complaint_type ASC) AS rn
  FROM (SELECT borough, complaint_type, count(unique_key) AS ct FROM service_requests
        WHERE borough IS NOT NULL AND complaint_type IS NOT NULL
        GROUP BY borough, complaint_type)
) WHERE rn = 1
"""

TOP_COMPLAINT_PER_BOROUGH_NULL_ZERO_SQL = """
SELECT borough, complaint_type, ct FROM (
  SELECT borough, complaint_type, ct,
         row_number() OVER (PARTITION BY borough ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS rn
  FROM (SELECT borough, complaint_type, count(complaint_type) AS ct FROM service_requests
        GROUP BY borough, complaint_type)
) WHERE rn = 1
"""

# The latest version of each request: newest resolution update, then newest closing time, then
# the greatest listed columns as text, null lowest.
LATEST_REQUESTS_SQL = """
SELECT unique_key, created_date, closed_date, status, agency, complaint_type, borough,
       resolution_action_updated_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY unique_key
      ORDER BY try_strptime(resolution_action_updated_date, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
               try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') DESC NULLS LAST,
               created_date DESC NULLS LAST, closed_date DESC NULLS LAST, status DESC NULLS LAST,
               agency DESC NULLS LAST, complaint_type DESC NULLS LAST, borough DESC NULLS LAST,
               resolution_action_updated_date DESC NULLS LAST) AS rn
  FROM service_requests
) WHERE rn = 1
"""

EXTRACT_REQUEST_COLUMNS_SQL = """
SELECT unique_key, agency_name, complaint_type, borough FROM service_requests
"""

MERGE_REQUEST_UPDATES_SQL = LATEST_REQUESTS_SQL

DATABASE_REQUEST_COUNTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
         complaint_type, ct
  FROM (SELECT complaint_type, count(*) AS ct
        FROM (SELECT CASE WHEN complaint_type = '' THEN NULL ELSE complaint_type END AS complaint_type
              FROM service_requests)
        GROUP BY complaint_type)
) WHERE rank <= 10
"""

TOP_COMPLAINT_TYPES_LATEST_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ct DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
         complaint_type, ct
  FROM (SELECT complaint_type, count(*) AS ct FROM ({LATEST_REQUESTS_SQL}) GROUP BY complaint_type)
) WHERE rank <= 10
"""

COMPLAINT_RESOLUTION_HOURS_SQL = f"""
SELECT complaint_type, count(*) AS closed_requests, avg(hours) AS mean_hours, max(hours) AS max_hours FROM (
  SELECT complaint_type,
         (epoch(try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p'))
          - epoch(try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'))) / 3600.0 AS hours
  FROM ({LATEST_REQUESTS_SQL}))
WHERE hours >= 0 GROUP BY complaint_type
"""

BOROUGH_MONTHLY_COMPLAINTS_SQL = f"""
SELECT borough, strftime(try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'), '%Y-%m') AS month, count(*) AS requests
FROM ({LATEST_REQUESTS_SQL}) GROUP BY 1, 2
"""

OPEN_REQUEST_BACKLOG_SQL = f"""
WITH r AS (SELECT agency, try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') AS created,
                  try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') AS closed FROM ({LATEST_REQUESTS_SQL})),
k AS (SELECT * FROM r WHERE created IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(created)), date_trunc('month', max(created)), INTERVAL 1 MONTH)) AS month FROM k),
a AS (SELECT DISTINCT agency FROM k)
SELECT a.agency, CAST(m.month AS DATE) AS month, count(k.created) AS open_requests
FROM a CROSS JOIN m LEFT JOIN k ON k.agency IS NOT DISTINCT FROM a.agency AND k.created < m.month + INTERVAL 1 MONTH
     AND (k.closed IS NULL OR k.closed >= m.month + INTERVAL 1 MONTH)
GROUP BY 1, 2
"""


def _typed_sql(column: str) -> str:
    marks = ", ".join(f"'{m}'" for m in NULL_MARKS)
    text = f"CASE WHEN {column} NOT IN ({marks}) THEN {column} END"
    if column in REQUEST_TIMES:
        return f"try_strptime({text}, '%m/%d/%Y %I:%M:%S %p') AS {column}"
    if column in REQUEST_NUMBERS:
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({column} AS DOUBLE) END AS {column}"
    return f"{text} AS {column}"


TYPED_SERVICE_REQUESTS_SQL = f"SELECT {', '.join(map(_typed_sql, REQUEST_COLUMNS))} FROM service_requests"
