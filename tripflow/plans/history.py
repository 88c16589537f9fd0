"""One history of all trips, whichever source reported them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.requests import accepted_requests
from ..schema import TRIP_COLUMNS
from ..sources.sinks import write_run
from . import inputs
from .layout import Lake
from .serving import PARSED_REQUESTS_CTES, staged_requests


def merged_trips(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct trips of both tables, with the number of rows that report each.

    Trips are the same if all their 20 fields are. Grouping takes NULL as equal to
    NULL, NaN to NaN and -0.0 to 0.0. Reports are counted before the shuffle, so a
    trip that is reported very often costs one row a task.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    reports = feed.select(*TRIP_COLUMNS, one.alias("feed"), none.alias("request")).unionByName(
        requests.select(*TRIP_COLUMNS, none.alias("feed"), one.alias("request"))
    )
    return reports.groupBy(*TRIP_COLUMNS).agg(F.sum("feed").alias("n_feed"), F.sum("request").alias("n_requests"))


def merge_trip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every trip of the feed and of the accepted requests once, in place of
    the previous history. Nothing is cleaned."""
    lake = Lake.for_source(spark, source_dir)
    trips = merged_trips(inputs.trips(spark, source_dir), accepted_requests(staged_requests(spark, source_dir)))
    return spark.read.parquet(write_run(trips, lake.table_location("trip_history")))


# Reference SQL (DuckDB dialect).
MERGE_TRIP_HISTORY_SQL = (
    f"WITH {PARSED_REQUESTS_CTES}, reports AS (SELECT {', '.join(TRIP_COLUMNS)}, 1 AS feed FROM taxi_trips "
    f"UNION ALL SELECT {', '.join(TRIP_COLUMNS)}, 0 FROM parsed WHERE accepted) "
    f"SELECT {', '.join(TRIP_COLUMNS)}, sum(feed) AS n_feed, sum(1 - feed) AS n_requests FROM reports "
    f"GROUP BY {', '.join(TRIP_COLUMNS)}"
)
