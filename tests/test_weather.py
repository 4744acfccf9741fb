"""Weather jobs against DuckDB, hand-worked comfort cases and clustering laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from compare import assert_same_rows, oracle, rows_of
from pyspark.sql import functions as F

from quarry.operators import weather as wx
from quarry.operators.day_clusters import cluster_means, grouped_day_clusters
from quarry.operators.scaling import min_max_scaled
from quarry.plans import weather as wp

CASES = [
    (wp.daily_weather_means, wp.DAILY_WEATHER_MEANS_SQL),
    (wp.day_of_year_normals, wp.DAY_OF_YEAR_NORMALS_SQL),
    (wp.comfort_window_sums, wp.COMFORT_WINDOW_SUMS_SQL),
    (wp.comfort_windows, wp.COMFORT_WINDOWS_SQL),
    (wp.clean_daily_weather_means, wp.CLEAN_DAILY_WEATHER_MEANS_SQL),
    (wp.scaled_daily_features, wp.SCALED_DAILY_FEATURES_SQL),
    (wp.weather_monthly_normals, wp.WEATHER_MONTHLY_NORMALS_SQL),
    (wp.complete_daily_weather, wp.COMPLETE_DAILY_WEATHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_oracle(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(query(spark, data_dir)), oracle(data_dir, sql))


def _normals(spark, temps):
    rows = [("C", d, float(t), 70.0, 1.0) for d, t in temps]
    return spark.createDataFrame(rows, "city string, day_of_year int, temperature double, "
                                       "humidity double, wind_speed double")


SEVEN = [(d, 300 if d == 5 else 295) for d in range(1, 8)]


@pytest.mark.parametrize("temps,days,expected", [
    (SEVEN, 3, [1, 2]),
    (SEVEN, 4, [1]),
    (SEVEN, 2, [1, 2, 3, 6]),
    ([(1, 295), (5, 295), (6, 295)], 3, [4]),
])
def test_comfort_window_cases(spark, temps, days, expected):
    got = wx.comfort_windows(_normals(spark, temps), days, 2021).collect()
    assert sorted(r.start_date for r in got) == [dt.date(2021, 1, d) for d in expected]


def test_mean_of_daily_means_and_leap_days(spark):
    rows = [("C", dt.datetime(2015, 1, 1, h), 280.0) for h in (1, 2, 3)] + [("C", dt.datetime(2016, 1, 1, 5), 304.0)]
    readings = spark.createDataFrame(rows, "city string, datetime timestamp_ntz, temperature double")
    for m in ("humidity", "pressure", "wind_speed", "wind_direction"):
        readings = readings.withColumn(m, readings.temperature * 0 + float("nan"))
    normals = wx.day_of_year_normals(wx.daily_means(readings))
    assert [(r.day_of_year, r.temperature, r.humidity) for r in normals.collect()] == [(1, 292.0, None)]
    leap = spark.createDataFrame([(dt.datetime(2015, 3, 1),), (dt.datetime(2016, 3, 1),)], "datetime timestamp_ntz")
    assert sorted(r.day_of_year for r in wx.with_calendar(leap).collect()) == [60, 61]


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([("g", 1.0, 5.0), ("g", 3.0, 5.0)], "g string, x double, y double")
    got = sorted(tuple(r.features) for r in min_max_scaled(df, ["x", "y"], ["g"]).collect())
    assert got == [(0.0, 0.5), (1.0, 0.5)]


def test_latest_reading_wins(spark):
    t = dt.datetime(2016, 5, 1, 12)
    rows = [("C", t, 280.0, dt.datetime(2016, 5, 1, 13)), ("C", t, 281.0, dt.datetime(2016, 5, 3)),
            ("C", t, 281.0, dt.datetime(2016, 5, 3)), ("C", t, 279.0, dt.datetime(2016, 5, 2))]
    df = spark.createDataFrame(rows, "city string, datetime timestamp_ntz, temperature double, received_at timestamp_ntz")
    got = wx.latest_readings(df, measures=["temperature"]).collect()
    assert [(r.temperature, r.received_at) for r in got] == [(281.0, dt.datetime(2016, 5, 3))]


def test_latest_reading_ties_use_stored_values(spark):
    t, r = dt.datetime(2016, 5, 1, 12), dt.datetime(2016, 5, 1, 13)
    rows = [("C", t, 280.0, 50.0, r), ("C", t, float("nan"), 40.0, r), ("C", t, None, 90.0, r)]
    df = spark.createDataFrame(rows, "city string, datetime timestamp_ntz, temperature double, "
                                     "humidity double, received_at timestamp_ntz")
    [got] = wx.latest_readings(df, measures=["temperature", "humidity"]).collect()
    assert got.humidity == 40.0 and got.temperature != got.temperature


def _assert_nearest_centre(labelled, groups, dims=5):
    centres = {}
    for r in cluster_means(labelled, groups, dims=dims).collect():
        centres.setdefault(tuple(r[g] for g in groups), {})[r.cluster_id] = np.array(r.center)
    for r in labelled.collect():
        own = centres[tuple(r[g] for g in groups)]
        x = np.array(r.features)
        dists = {c: float(((x - v) ** 2).sum()) for c, v in own.items()}
        assert dists[r.cluster_id] <= min(dists.values()) + 1e-9
        assert 0 <= r.cluster_id < 5


def test_weather_day_clusters_laws(spark, sf001):
    labels = wp.weather_day_clusters(spark, sf001)
    again = wp.weather_day_clusters(spark, sf001)
    assert sorted(rows_of(labels.select("day_of_year", "cluster_id"))) == sorted(
        rows_of(again.select("day_of_year", "cluster_id")))
    scaled = wp.scaled_daily_features(spark, sf001)
    joined = scaled.join(labels.select("day_of_year", "cluster_id"), "day_of_year")
    assert joined.count() == scaled.count() == labels.count()
    _assert_nearest_centre(joined, [])
    centres = {r.cluster_id: np.array(r.center) for r in wp.weather_cluster_centers(spark, sf001).collect()}
    assert set(centres) == {r.cluster_id for r in labels.collect()}
    for v in centres.values():
        assert ((v >= -1e-12) & (v <= 1 + 1e-12)).all()


def test_all_cities_clusters_laws(spark, sf001):
    got = wp.weather_day_clusters_all_cities(spark, sf001)
    daily = wx.daily_means(spark.read.parquet(os.path.join(sf001, "weather_readings.parquet"))).dropna(
        subset=wp.DAY_FEATURES)
    scaled = min_max_scaled(daily, wp.DAY_FEATURES, ["city", "year"])
    assert got.count() == scaled.count()
    joined = scaled.join(got, ["city", "year", "day_of_year"])
    _assert_nearest_centre(joined, ["city", "year"])


def test_grouped_clusters_small_groups(spark):
    rows = [("a", 1, [0.0, 0.0]), ("a", 2, [1.0, 1.0]), ("b", 1, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "g string, day_of_year int, features array<double>")
    got = sorted(rows_of(grouped_day_clusters(df, ["g"], k=5, seed=1)))
    assert [r[:2] for r in got] == [("a", 1), ("a", 2), ("b", 1)]
    assert got[0][2] != got[1][2]


def test_windows_by_length_equal_single_lengths(spark, odd_dir):
    normals = wx.day_of_year_normals(wx.daily_means(spark.read.parquet(f"{odd_dir}/weather_readings.parquet")))
    got = sorted(rows_of(wx.comfort_windows_by_length(normals, [2, 7, 21], 2021)))
    expected = sorted((r.city, days, r.start_date) for days in (2, 7, 21)
                      for r in wx.comfort_windows(normals, days, 2021).collect())
    assert got == expected and expected


def test_long_gaps_are_filled_by_days(spark):
    rows = [("A", "2015-12-30 10:00", 10.0, None), ("A", "2016-03-09 10:00", 80.0, 5.0), ("A", "2016-03-09 11:00", 80.0, float("nan")),
            ("A", "2016-03-11 01:00", None, None), ("B", "2016-01-01 00:00", None, 1.0)]
    readings = spark.createDataFrame(rows, "city string, at string, t double, h double").withColumn("at", F.col("at").cast("timestamp_ntz"))
    got = {(r.city, r.date.isoformat()): (r.t, r.h, r.readings) for r in wx.complete_days(readings, ["t", "h"], ts="at").collect()}
    assert len(got) == 73 + 1
    assert got["A", "2015-12-31"] == (11.0, None, 0) and got["A", "2016-02-29"] == (71.0, None, 0)
    assert got["A", "2016-03-09"] == (80.0, 5.0, 2) and got["A", "2016-03-10"] == got["A", "2016-03-11"][:2] + (0,) == (None, None, 0)
    assert got["B", "2016-01-01"] == (None, 1.0, 1)


def test_jobs_take_other_cities_years_and_bounds(spark, sf001):
    days = wp.weather_day_clusters(spark, sf001, year=2015, k=3)
    assert days.select("cluster_id").distinct().count() == 3
    wide = {m: (-1e9, 1e9) for m in wx.COMFORT_BOUNDS}
    found = wp.comfort_windows(spark, sf001, days=5, year=2019, bounds=wide).groupBy("city").count().collect()
    assert found and all(r["count"] == 362 for r in found)
