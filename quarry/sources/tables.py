"""Readers for the raw input tables, stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# The 41 columns of the service-request export, in export order. Every one is text.
REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "location_type", "incident_zip", "incident_address", "street_name",
    "cross_street_1", "cross_street_2", "intersection_street_1", "intersection_street_2",
    "address_type", "city", "landmark", "facility_type", "status", "due_date",
    "resolution_description", "resolution_action_updated_date", "community_board", "bbl",
    "borough", "x_coordinate_state_plane", "y_coordinate_state_plane", "open_data_channel_type",
    "park_facility_name", "park_borough", "vehicle_type", "taxi_company_borough",
    "taxi_pick_up_location", "bridge_highway_name", "bridge_highway_direction", "road_ramp",
    "bridge_highway_segment", "latitude", "longitude", "location",
]

WEATHER_MEASURES = ["temperature", "humidity", "pressure", "wind_speed", "wind_direction"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def as_lines(table: DataFrame, column: str, separator: str) -> DataFrame:
    """``table`` with a list column joined to a line, so that jobs take loaded tables and raw lines alike."""
    if isinstance(table.schema[column].dataType, ArrayType):
        return table.withColumn(column, F.array_join(F.col(column).cast("array<string>"), separator))
    return table


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lines(read_table(spark, data_dir, "friend_lists"), "friends", ",")


def browse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lines(read_table(spark, data_dir, "browse_sessions"), "items", " ")


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kmeans_points")


def centroid_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "centroid_seeds")


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")
