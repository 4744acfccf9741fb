"""Streaming jobs: final results equal the batch jobs whatever the batching, and restarts
from the checkpoint count nothing twice."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, oracle, rows_of
from pyspark.sql import functions as F

from quarry.plans import baskets as bk
from quarry.plans import requests as rq
from quarry.plans import weather as wp
from quarry.sources import snapshots
from quarry.sources.tables import read_table
from quarry.streaming import baskets as sb
from quarry.streaming import requests as sr
from quarry.streaming import weather as sw


def _stream_folder(spark, data_dir, name, tmp_path, parts=3):
    """The table split into ``parts`` Parquet files side by side, one per micro-batch."""
    root = tmp_path / f"{name}_src"
    for i, piece in enumerate(read_table(spark, data_dir, name).randomSplit([1.0] * parts, seed=11)):
        piece.coalesce(1).write.parquet(str(root / f"part{i}"))
    flat = tmp_path / f"{name}_flat"
    flat.mkdir()
    for i in range(parts):
        d = root / f"part{i}"
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(d / f, flat / f"{name}-{i}.parquet")
    return str(flat)


def test_complaint_counts_multi_batch_and_restart(spark, sf001, tmp_path):
    folder = _stream_folder(spark, sf001, "service_requests", tmp_path, parts=3)
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    got = sr.stream_complaint_counts(spark, folder, table, ck, file_glob="service_requests-*.parquet", max_files=1)
    expected = oracle(sf001, rq.COMPLAINT_TYPE_COUNTS_SQL)
    assert_same_rows(rows_of(got), expected)
    again = sr.stream_complaint_counts(spark, folder, table, ck, file_glob="service_requests-*.parquet", max_files=1)
    assert_same_rows(rows_of(again), expected)


def test_top_per_borough_stream(spark, sf001, tmp_path):
    folder = _stream_folder(spark, sf001, "service_requests", tmp_path, parts=2)
    got = sr.stream_top_complaint_per_borough(spark, folder, str(tmp_path / "t"), str(tmp_path / "ck"),
                                              file_glob="service_requests-*.parquet", max_files=1)
    assert_same_rows(rows_of(got), oracle(sf001, rq.TOP_COMPLAINT_PER_BOROUGH_SQL))


def test_request_upsert_stream(spark, odd_dir, tmp_path):
    folder = _stream_folder(spark, odd_dir, "service_requests", tmp_path, parts=3)
    got = sr.stream_request_upsert(spark, folder, str(tmp_path / "t"), str(tmp_path / "ck"),
                                   file_glob="service_requests-*.parquet", max_files=1)
    assert_same_rows(rows_of(got), oracle(odd_dir, rq.LATEST_REQUESTS_SQL))


def test_item_counts_stream(spark, odd_dir, tmp_path):
    folder = _stream_folder(spark, odd_dir, "browse_sessions", tmp_path, parts=3)
    got = sb.stream_item_counts(spark, folder, str(tmp_path / "t"), str(tmp_path / "ck"),
                                file_glob="browse_sessions-*.parquet", max_files=1)
    expected = oracle(odd_dir, bk.ITEM_SESSION_COUNTS_SQL)
    assert_same_rows(rows_of(got), expected)


STREAM_MEANS_SQL = wp.ACCEPTED_DAILY_MEANS_SQL


def test_daily_means_stream_with_late_side_table(spark, odd_dir, tmp_path):
    folder = _stream_folder(spark, odd_dir, "weather_readings", tmp_path, parts=3)
    late = str(tmp_path / "late")
    got = sw.stream_daily_means(spark, folder, str(tmp_path / "t"), late, str(tmp_path / "ck"),
                                file_glob="weather_readings-*.parquet", max_files=1)
    assert_same_rows(rows_of(got), oracle(odd_dir, STREAM_MEANS_SQL))
    late_rows = snapshots.read_all(spark, late).count()
    expected_late = oracle(odd_dir, "SELECT count(*) FROM weather_readings "
                                    "WHERE NOT (received_at < CAST(CAST(datetime AS DATE) + 4 AS TIMESTAMP))")[0][0]
    assert late_rows == expected_late


@pytest.mark.parametrize("period", ["year", "quarter"])
def test_upsert_daily_means_batches_and_resume(spark, sf001, tmp_path, period):
    readings = read_table(spark, sf001, "weather_readings")
    table = str(tmp_path / "daily")
    early = readings.filter(F.year("received_at") <= 2014)
    sw.upsert_daily_means(early, table, period)
    got = sw.upsert_daily_means(readings, table, period)
    assert_same_rows(rows_of(got), oracle(sf001, wp.DAILY_WEATHER_MEANS_SQL))


def test_upsert_daily_means_resumes_inside_a_period(spark, sf001, tmp_path):
    readings = read_table(spark, sf001, "weather_readings")
    table = str(tmp_path / "daily")
    sw.upsert_daily_means(readings.filter(F.col("received_at") < F.lit("2017-11-10").cast("timestamp_ntz")), table, "quarter")
    got = sw.upsert_daily_means(readings, table, "quarter")
    assert_same_rows(rows_of(got), oracle(sf001, wp.DAILY_WEATHER_MEANS_SQL))
    written = snapshots.versions(spark, table)
    again = sw.upsert_daily_means(readings, table, "quarter")
    assert snapshots.versions(spark, table) == written == [0, 1]
    assert_same_rows(rows_of(again), oracle(sf001, wp.DAILY_WEATHER_MEANS_SQL))
    assert snapshots.read(spark, table, 1).agg(F.min("batch")).first()[0] == 20174  # earlier quarters stay as they are


@pytest.mark.parametrize("name, job, sql", [
    ("service_requests", sr.streaming_complaint_counts, rq.COMPLAINT_TYPE_COUNTS_SQL),
    ("browse_sessions", sb.streaming_item_counts, bk.ITEM_SESSION_COUNTS_SQL),
    ("weather_readings", sw.streaming_daily_weather_means, wp.ACCEPTED_DAILY_MEANS_SQL),
])
def test_streams_read_tables_stored_as_folders(spark, odd_dir, tmp_path, name, job, sql):
    read_table(spark, odd_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(rows_of(job(spark, str(tmp_path))), oracle(odd_dir, sql))


def test_upsert_daily_means_in_other_time_zone(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "weather_readings")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sw.upsert_daily_means(readings, str(tmp_path / "daily"), "month")
        rows = rows_of(got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(rows, oracle(sf0001, wp.DAILY_WEATHER_MEANS_SQL))


def _two_then_three(spark, data_dir, name, tmp_path, run, check):
    source = _stream_folder(spark, data_dir, name, tmp_path, parts=3)
    names = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    live = tmp_path / "live"
    live.mkdir()
    for f in names[:2]:
        os.link(os.path.join(source, f), live / f)
    run(str(live))
    os.link(os.path.join(source, names[2]), live / names[2])
    check(run(str(live)))


def test_top_per_borough_restart(spark, odd_dir, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")

    def run(folder):
        return sr.stream_top_complaint_per_borough(spark, folder, table, ck, "service_requests-*.parquet", 1)

    _two_then_three(spark, odd_dir, "service_requests", tmp_path, run,
                    lambda df: assert_same_rows(rows_of(df), oracle(odd_dir, rq.TOP_COMPLAINT_PER_BOROUGH_SQL)))


def test_daily_means_restart(spark, odd_dir, tmp_path):
    table, late, ck = str(tmp_path / "t"), str(tmp_path / "late"), str(tmp_path / "ck")

    def run(folder):
        return sw.stream_daily_means(spark, folder, table, late, ck, "weather_readings-*.parquet", 1)

    _two_then_three(spark, odd_dir, "weather_readings", tmp_path, run,
                    lambda df: assert_same_rows(rows_of(df), oracle(odd_dir, wp.ACCEPTED_DAILY_MEANS_SQL)))
    expected_late = oracle(odd_dir, "SELECT count(*) FROM weather_readings "
                                    "WHERE NOT (received_at < CAST(CAST(datetime AS DATE) + 4 AS TIMESTAMP))")[0][0]
    assert snapshots.read_all(spark, late).count() == expected_late
