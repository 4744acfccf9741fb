"""Weather jobs: daily means, normals, comfortable stretches and clusters of similar days.

The comfort report answers "where and when are 21 consecutive days typically comfortable?":
readings become daily means, daily means become day-of-year normals averaged over years, and
every run of 21 normal rows inside the temperature, humidity and wind bounds yields a start
date. The clustering jobs group the days of a city-year by scaled weather.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import weather as wx
from quarry.operators.day_clusters import cluster_means, grouped_day_clusters, mllib_day_clusters
from quarry.operators.scaling import min_max_scaled
from quarry.session import fresh_dir
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import WEATHER_MEASURES, weather_readings

COMFORT_DAYS = 21
TARGET_YEAR = 2021
CLUSTER_CITY = "Brambamoor"
CLUSTER_YEAR = 2016
CLUSTERS = 5
CLUSTER_SEED = 1337
# Features of a day, in order: its position in the year and four daily means.
DAY_FEATURES = ["day_of_year", "temperature", "humidity", "pressure", "wind_speed"]


def daily_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every measure per city and calendar day."""
    return wx.daily_means(weather_readings(spark, data_dir))


def day_of_year_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical temperature, humidity and wind per city and day of year (mean of daily means)."""
    return wx.day_of_year_normals(wx.daily_means(weather_readings(spark, data_dir)))


COMPLETE_MEASURES = ["temperature", "humidity", "pressure", "wind_speed"]


def complete_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of every city without missing days: gaps are filled between the neighbouring days."""
    return wx.complete_days(weather_readings(spark, data_dir), COMPLETE_MEASURES)


def weather_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical temperature, humidity and wind per city and calendar month (mean of monthly
    means over years)."""
    return wx.monthly_normals(weather_readings(spark, data_dir))


def comfort_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normal row: which measures are comfortable, and how many of the 21 rows around are."""
    normals = wx.day_of_year_normals(wx.daily_means(weather_readings(spark, data_dir)))
    return wx.comfort_window_sums(normals, COMFORT_DAYS)


def comfort_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = COMFORT_DAYS,
                    year: int = TARGET_YEAR, bounds: Mapping[str, tuple[float, float]] = wx.COMFORT_BOUNDS) -> DataFrame:
    """Start dates of comfortable 21-day stretches, also written as a CSV folder with a header."""
    normals = wx.day_of_year_normals(wx.daily_means(weather_readings(spark, data_dir)))
    starts = wx.comfort_windows(normals, days, year, bounds=bounds)
    out = out_dir or fresh_dir(spark, "comfort_windows")
    write_csv(starts.orderBy("city", "start_date"), out)
    return read_csv(spark, out, "city string, start_date date")


COMFORT_LENGTHS = [7, 14, 21]


def comfort_windows_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start dates of comfortable stretches of 7, 14 and 21 normal days, in one pass."""
    normals = wx.day_of_year_normals(wx.daily_means(weather_readings(spark, data_dir)))
    return wx.comfort_windows_by_length(normals, COMFORT_LENGTHS, TARGET_YEAR)


def clean_daily_weather_means(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Daily means after keeping one reading per instant (latest arrival, corrections applied).

    The deduplicated readings are written as a table first, and the means are read from it.
    """
    path = readings_dir or fresh_dir(spark, "clean_weather_readings")
    wx.latest_readings(weather_readings(spark, data_dir)).write.parquet(path)
    return wx.daily_means(spark.read.parquet(path))


def _city_year_days(spark: SparkSession, data_dir: str, city: str, year: int) -> DataFrame:
    readings = wx.city_year_readings(weather_readings(spark, data_dir), city, year)
    daily = wx.daily_means(readings)
    kept = daily.dropna(subset=DAY_FEATURES)
    return min_max_scaled(kept, DAY_FEATURES, groups=["city", "year"])


def scaled_daily_features(spark: SparkSession, data_dir: str, city: str = CLUSTER_CITY, year: int = CLUSTER_YEAR) -> DataFrame:
    """Min-max scaled features of each day of the clustered city-year."""
    return _city_year_days(spark, data_dir, city, year).select("day_of_year", "features")


def weather_day_clusters(spark: SparkSession, data_dir: str, city: str = CLUSTER_CITY, year: int = CLUSTER_YEAR,
                         k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Each day of the city-year with its cluster (k = 5, seed 1337) and unscaled means."""
    labelled = mllib_day_clusters(_city_year_days(spark, data_dir, city, year), k, seed)
    return labelled.select("day_of_year", "cluster_id", *WEATHER_MEASURES)


def weather_cluster_centers(spark: SparkSession, data_dir: str, city: str = CLUSTER_CITY, year: int = CLUSTER_YEAR,
                            k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Centre of each non-empty day cluster in scaled units: the mean of its days."""
    labelled = mllib_day_clusters(_city_year_days(spark, data_dir, city, year), k, seed)
    return cluster_means(labelled, dims=len(DAY_FEATURES))


def weather_day_clusters_all_cities(spark: SparkSession, data_dir: str, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Five-way day clusters of every city-year, each fitted on its own."""
    daily = wx.daily_means(weather_readings(spark, data_dir)).dropna(subset=DAY_FEATURES)
    scaled = min_max_scaled(daily, DAY_FEATURES, groups=["city", "year"])
    return grouped_day_clusters(scaled, ["city", "year"], k, seed)


# DuckDB statements of the same results.

_DAILY = """
SELECT city, CAST(year(datetime) AS INTEGER) AS year, CAST(dayofyear(datetime) AS INTEGER) AS day_of_year,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
       avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity,
       avg(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END) AS pressure,
       avg(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) AS wind_speed,
       avg(CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END) AS wind_direction
FROM {source} GROUP BY 1, 2, 3
"""

DAILY_WEATHER_MEANS_SQL = _DAILY.format(source="weather_readings")

DAY_OF_YEAR_NORMALS_SQL = f"""
SELECT city, day_of_year, avg(temperature) AS temperature, avg(humidity) AS humidity,
       avg(wind_speed) AS wind_speed
FROM ({DAILY_WEATHER_MEANS_SQL}) GROUP BY 1, 2
"""

WEATHER_MONTHLY_NORMALS_SQL = """
SELECT city, month, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
FROM (
  SELECT city, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
         avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
         avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity,
         avg(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) AS wind_speed
  FROM weather_readings GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

_FLAGS = f"""
SELECT city, day_of_year,
       CAST(temperature > 290 AND temperature < 300 AS INTEGER) AS temperature_ok,
       CAST(humidity > 60 AND humidity < 90 AS INTEGER) AS humidity_ok,
       CAST(wind_speed > 0 AND wind_speed < 2 AS INTEGER) AS wind_ok
FROM ({DAY_OF_YEAR_NORMALS_SQL})
"""

COMFORT_WINDOW_SUMS_SQL = f"""
SELECT city, day_of_year, temperature_ok, humidity_ok, wind_ok,
       sum(temperature_ok) OVER w AS temperature_sum,
       sum(humidity_ok) OVER w AS humidity_sum,
       sum(wind_ok) OVER w AS wind_sum
FROM ({_FLAGS})
WINDOW w AS (PARTITION BY city ORDER BY day_of_year ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
"""

COMFORT_WINDOWS_SQL = f"""
SELECT city, CAST(DATE '2021-01-01' + CAST(day_of_year - 11 AS INTEGER) AS DATE) AS start_date FROM (
  SELECT city, day_of_year, count(*) OVER w AS n,
         sum(CASE WHEN temperature_ok = 1 AND humidity_ok = 1 AND wind_ok = 1 THEN 1 ELSE 0 END) OVER w AS ok
  FROM ({_FLAGS})
  WINDOW w AS (PARTITION BY city ORDER BY day_of_year ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
) WHERE n = 21 AND ok = 21
"""

# Daily means over readings that arrived at most three days after their day ended.
ACCEPTED_DAILY_MEANS_SQL = """
SELECT city, CAST(datetime AS DATE) AS date,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
       avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity,
       avg(CASE WHEN isnan(pressure) THEN NULL ELSE pressure END) AS pressure,
       avg(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) AS wind_speed,
       avg(CASE WHEN isnan(wind_direction) THEN NULL ELSE wind_direction END) AS wind_direction,
       count(*) AS readings
FROM weather_readings WHERE received_at < CAST(CAST(datetime AS DATE) + 4 AS TIMESTAMP)
GROUP BY 1, 2
"""

_LATEST_READINGS = """
(SELECT city, datetime, temperature, humidity, pressure, wind_speed, wind_direction FROM (
  SELECT *, row_number() OVER (PARTITION BY city, datetime ORDER BY received_at DESC,
             temperature DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
             wind_speed DESC NULLS LAST, wind_direction DESC NULLS LAST) AS rn
  FROM weather_readings) WHERE rn = 1)
"""

CLEAN_DAILY_WEATHER_MEANS_SQL = _DAILY.format(source=_LATEST_READINGS)

SCALED_DAILY_FEATURES_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_WEATHER_MEANS_SQL})
           WHERE city = '{CLUSTER_CITY}' AND year = {CLUSTER_YEAR}
             AND temperature IS NOT NULL AND humidity IS NOT NULL AND pressure IS NOT NULL
             AND wind_speed IS NOT NULL),
m AS (SELECT min(day_of_year) a0, max(day_of_year) b0, min(temperature) a1, max(temperature) b1,
             min(humidity) a2, max(humidity) b2, min(pressure) a3, max(pressure) b3,
             min(wind_speed) a4, max(wind_speed) b4 FROM d)
SELECT day_of_year, [
  CASE WHEN b0 = a0 THEN 0.5 ELSE (day_of_year - a0) / (b0 - a0) END,
  CASE WHEN b1 = a1 THEN 0.5 ELSE (temperature - a1) / (b1 - a1) END,
  CASE WHEN b2 = a2 THEN 0.5 ELSE (humidity - a2) / (b2 - a2) END,
  CASE WHEN b3 = a3 THEN 0.5 ELSE (pressure - a3) / (b3 - a3) END,
  CASE WHEN b4 = a4 THEN 0.5 ELSE (wind_speed - a4) / (b4 - a4) END] AS features
FROM d, m
"""

_FILLED = ", ".join(
    f"coalesce({m}, b_{m}.v + (a_{m}.v - b_{m}.v) * (date - b_{m}.d) / nullif(a_{m}.d - b_{m}.d, 0)) AS {m}" for m in COMPLETE_MEASURES)
_KNOWN = ", ".join(
    f"last_value(CASE WHEN {m} IS NOT NULL THEN {{'d': date, 'v': {m}}} END IGNORE NULLS) OVER "
    f"(PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b_{m}, "
    f"first_value(CASE WHEN {m} IS NOT NULL THEN {{'d': date, 'v': {m}}} END IGNORE NULLS) OVER "
    f"(PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a_{m}" for m in COMPLETE_MEASURES)
_DAY_MEANS = ", ".join(f"avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}" for m in COMPLETE_MEASURES)

COMPLETE_DAILY_WEATHER_SQL = f"""
WITH d AS (SELECT city, CAST(datetime AS DATE) AS date, {_DAY_MEANS}, count(*) AS readings FROM weather_readings GROUP BY 1, 2),
c AS (SELECT city, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d GROUP BY city),
w AS (SELECT c.city, c.date, {", ".join(COMPLETE_MEASURES)}, coalesce(readings, 0) AS readings FROM c LEFT JOIN d USING (city, date)),
k AS (SELECT *, {_KNOWN} FROM w)
SELECT city, date, {_FILLED}, readings FROM k
"""
