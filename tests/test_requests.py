"""Request reports against DuckDB, plus hand-worked null-handling cases."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, oracle, rows_of
from pyspark.sql import functions as F
from quarry.operators.backlog import backlog
from quarry.plans import requests as rq
from quarry.sources.tables import REQUEST_COLUMNS

CASES = [
    (rq.complaint_type_counts, rq.COMPLAINT_TYPE_COUNTS_SQL),
    (rq.borough_complaint_counts, rq.BOROUGH_COMPLAINT_COUNTS_SQL),
    (rq.top_complaint_types, rq.TOP_COMPLAINT_TYPES_SQL),
    (rq.top_complaint_types_nonnull, rq.TOP_COMPLAINT_TYPES_NONNULL_SQL),
    (rq.top_complaint_types_null_zero, rq.TOP_COMPLAINT_TYPES_NULL_ZERO_SQL),
    (rq.top_agencies_by_name, rq.TOP_AGENCIES_BY_NAME_SQL),
    (rq.top_agencies_by_name_nonnull, rq.TOP_AGENCIES_BY_NAME_NONNULL_SQL),
    (rq.top_agencies_by_name_null_zero, rq.TOP_AGENCIES_BY_NAME_NULL_ZERO_SQL),
    (rq.top_agencies_by_code, rq.TOP_AGENCIES_BY_CODE_SQL),
    (rq.top_complaint_per_borough, rq.TOP_COMPLAINT_PER_BOROUGH_SQL),
    (rq.top_complaint_per_borough_nonnull, rq.TOP_COMPLAINT_PER_BOROUGH_NONNULL_SQL),
    (rq.top_complaint_per_borough_null_zero, rq.TOP_COMPLAINT_PER_BOROUGH_NULL_ZERO_SQL),
    (rq.top_complaint_types_latest, rq.TOP_COMPLAINT_TYPES_LATEST_SQL),
    (rq.complaint_resolution_hours, rq.COMPLAINT_RESOLUTION_HOURS_SQL),
    (rq.borough_monthly_complaints, rq.BOROUGH_MONTHLY_COMPLAINTS_SQL),
    (rq.open_request_backlog, rq.OPEN_REQUEST_BACKLOG_SQL),
    (rq.typed_service_requests, rq.TYPED_SERVICE_REQUESTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


@pytest.fixture
def small_requests(spark):
    rows = [
        ("1", "P", "Police", "Noise", "North"),
        ("2", "P", "Police", "Noise", "North"),
        ("3", "H", "Housing", "Heat", "North"),
        ("4", "H", "Housing", "Heat", "South"),
        ("5", "P", "Precinct 9", "Noise", "South"),
        ("6", "H", "Housing", None, "South"),
        ("7", "H", "Housing", None, "South"),
        ("8", "P", "Police", "Noise", None),
    ]
    schema = "unique_key string, agency string, agency_name string, complaint_type string, borough string"
    return spark.createDataFrame(rows, schema)


LOAD_CASES = [
    (rq.extract_request_columns, rq.EXTRACT_REQUEST_COLUMNS_SQL),
    (rq.merge_request_updates, rq.MERGE_REQUEST_UPDATES_SQL),
    (rq.database_request_counts, rq.DATABASE_REQUEST_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_loads_match_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


def test_upsert_is_order_and_batch_free(spark, odd_dir, tmp_path):
    from quarry.sources import snapshots
    from quarry.sources.tables import service_requests
    rows = service_requests(spark, odd_dir)
    whole = str(tmp_path / "whole")
    rq.apply_request_updates(rows, whole)
    rq.apply_request_updates(rows, whole)
    split = str(tmp_path / "split")
    for part in rows.randomSplit([0.3, 0.3, 0.4], seed=7):
        rq.apply_request_updates(part, split)
    assert sorted(rows_of(snapshots.read(spark, whole)), key=str) == sorted(rows_of(snapshots.read(spark, split)), key=str)
    assert snapshots.versions(spark, whole) == [0, 1]


def test_load_export_round_trip(spark, tmp_path):
    from quarry.sources.tables import REQUEST_COLUMNS
    # Made-up request rows for the test: a quoted comma, a doubled quote, blanks kept.
    rows = [tuple(f"{c}-{i}" for c in REQUEST_COLUMNS) for i in range(3)]
    rows[1] = ("7", " lead", "trail ", 'say "hi", ok', *rows[1][4:])
    rows[2] = ("7", "", *rows[2][2:])
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REQUEST_COLUMNS))
    csv_dir = str(tmp_path / "export")
    from quarry.sources.files import write_csv
    write_csv(df, csv_dir)
    table = str(tmp_path / "table")
    got = rq.load_request_export(spark, csv_dir, table)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(rows_of(got), key=str) == sorted(expected, key=str)
    again = rq.load_request_export(spark, csv_dir, table)
    assert again.count() == 3


def test_request_time_parsing(spark):
    import datetime as dt

    from quarry.functions.dates import request_time
    texts = ["01/08/2016 01:08:05 PM", "12/31/2020 12:00:00 AM", "12/31/2020 12:30:00 PM", "garbage",
             "13/45/2020 01:02:03 PM", "02/30/2016 12:00:00 AM", "01/01/2016 00:00:00 AM", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(request_time("t")).collect()]
    assert got == [dt.datetime(2016, 1, 8, 13, 8, 5), dt.datetime(2020, 12, 31, 0, 0), dt.datetime(2020, 12, 31, 12, 30),
                   None, None, None, None, None, None]


def test_resolution_percentiles_close_to_exact(spark, sf001):
    import math
    got = {r[0]: r[1:] for r in rows_of(rq.complaint_resolution_percentiles(spark, sf001))}
    exact_sql = f"""
        SELECT complaint_type, list(hours ORDER BY hours) FROM (
          SELECT complaint_type,
                 (epoch(try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p'))
                  - epoch(try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p'))) / 3600.0 AS hours
          FROM ({rq.LATEST_REQUESTS_SQL})) WHERE hours >= 0 GROUP BY complaint_type"""
    exact = {k: v for k, v in oracle(sf001, exact_sql)}
    assert set(got) == set(exact)
    for key, values in exact.items():
        n, med, p90 = got[key]
        assert n == len(values)
        for q, value in ((0.5, med), (0.9, p90)):
            slack = max(1, math.ceil(n / rq.PERCENTILE_ACCURACY))
            target = max(0, math.ceil(q * n) - 1)
            low, high = values[max(0, target - slack)], values[min(n - 1, target + slack)]
            assert low - 1e-9 <= value <= high + 1e-9


def test_database_read_in_three_ranges(spark, odd_dir):
    got = rq.database_request_counts(spark, odd_dir, reads=3)
    assert_same_rows(rows_of(got), oracle(odd_dir, rq.DATABASE_REQUEST_COUNTS_SQL))


def test_seconds_between_ignores_daylight_saving(spark):
    from quarry.functions.dates import request_time, seconds_between
    # Made-up times around the March 2016 change to summer time in New York.
    df = spark.createDataFrame([("03/13/2016 01:30:00 AM", "03/13/2016 03:30:00 AM"),
                                ("03/12/2016 11:00:00 PM", "03/14/2016 01:00:00 AM")], "a string, b string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(seconds_between(request_time("a"), request_time("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [7200, 26 * 3600]


def test_backlog_of_odd_cases(spark):
    rows = [("A", "2020-01-05", "2020-03-01"), ("A", "2020-01-09", None), ("A", "2020-02-10", "2020-01-02"),  # closed before it opened
            ("B", "2020-05-31", "2020-05-31"), (None, "2020-01-31", "2021-07-01"), ("C", None, "2020-02-02")]
    cases = spark.createDataFrame(rows, "agency string, opened string, closed string")
    got = backlog(cases, "agency", F.col("opened").cast("date"), F.col("closed").cast("date"))
    found = {}
    for agency, month, n in sorted(map(tuple, got.collect()), key=str):
        found.setdefault(agency, []).append(n)
    assert found == {"A": [2, 2, 1, 1, 1], "B": [0] * 5, None: [1] * 5}
    assert backlog(cases.limit(0), "agency", F.col("opened").cast("date"), F.col("closed").cast("date")).count() == 0


def test_unreadable_cells_go_to_quarantine(spark, tmp_path):
    # Made-up cells for the test.
    cells = {"unique_key": "7", "created_date": "02/30/2020 01:00:00 AM", "closed_date": "N/A", "latitude": "40.5", "longitude": "-74,0",
             "city": "na", "landmark": "nan"}
    rows = spark.createDataFrame([tuple(cells.get(c) for c in REQUEST_COLUMNS)] * 2, ", ".join(f"{c} string" for c in REQUEST_COLUMNS))
    got = rq.load_typed_requests(rows, str(tmp_path / "table"), str(tmp_path / "cells")).collect()
    assert [(r.created_date, r.closed_date, r.latitude, r.longitude, r.city, r.landmark) for r in got] == [(None, None, 40.5, None, "na", None)] * 2
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "cells")).collect())) == [
        ("7", "created_date", "02/30/2020 01:00:00 AM")] * 2 + [("7", "longitude", "-74,0")] * 2
