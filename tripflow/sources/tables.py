"""Readers for raw trips and for the two request feeds.

Each reader applies the declared schema instead of trusting the files, so a
column whose type drifts fails at read time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import ETA_REQUEST_SCHEMA, REQUEST_SCHEMA, TRIP_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records with the declared 20-column schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


def read_trip_requests(spark: SparkSession, path: str) -> DataFrame:
    """Received scoring requests: delivery id, receipt time and raw body."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_eta_requests(spark: SparkSession, path: str) -> DataFrame:
    """Pre-trip estimate requests with their six typed fields."""
    return spark.read.schema(ETA_REQUEST_SCHEMA).parquet(path)
