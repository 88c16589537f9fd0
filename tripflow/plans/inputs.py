"""Loading the raw tables of a source folder and the derived trip frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import with_duration
from ..sources.tables import read_eta_requests, read_trip_requests, read_trips, table_path

TRIPS_TABLE = "taxi_trips"
TRIP_REQUESTS_TABLE = "trip_requests"
ETA_REQUESTS_TABLE = "eta_requests"


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips of a source folder, with the declared schema."""
    return read_trips(spark, table_path(source_dir, TRIPS_TABLE))


def trips_with_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uncleaned trips plus ``duration_minutes`` (may be zero or negative)."""
    return with_duration(trips(spark, source_dir))


def trip_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_trip_requests(spark, table_path(source_dir, TRIP_REQUESTS_TABLE))


def eta_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_eta_requests(spark, table_path(source_dir, ETA_REQUESTS_TABLE))
