"""Streaming scoring jobs over a source folder, with sinks in its lake.

Requests and estimates go to the logs that the batch jobs write too. The stream
state and results are kept per model version: deploying a new model
starts a new stream that scores the whole feed with it, while restarting with
the same model resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest
from ..sources.tables import table_path
from ..streaming.scoring import (
    StreamSinks,
    read_sink,
    start_eta_request_stream,
    start_trip_request_stream,
    start_zone_duration_stream,
)
from . import inputs
from .exploration import COMPLETE_ROW_SQL, DURATION_SQL, VALID_ROW_SQL
from .layout import Lake
from .serving import ETA_COLUMNS, PARSED_REQUESTS_CTES, SCORE_COLUMNS, pretrip_model, serving_model

SCORE_SCHEMA = "request_id bigint, observed_duration double, estimated_duration double, model_version string"
ETA_SCHEMA = "request_id bigint, requested_at timestamp, estimated_duration double, model_version string"
ZONE_HOUR_SCHEMA = "PULocationID int, hour_start timestamp_ntz, n_trips bigint, seconds bigint"


def feed_path(source_dir: str, table: str) -> str:
    """A pattern that a stream can read whether the table is one file or a folder
    of files; a plain path to a single file is refused."""
    path = table_path(source_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def trip_stream_sinks(spark: SparkSession, source_dir: str, model_version: str) -> StreamSinks:
    lake = Lake.for_source(spark, source_dir)
    return StreamSinks(lake.stream(f"trip_requests/{model_version}"), lake.logs)


def eta_stream_sinks(spark: SparkSession, source_dir: str, model_version: str) -> StreamSinks:
    lake = Lake.for_source(spark, source_dir)
    return StreamSinks(lake.stream(f"eta_requests/{model_version}"), lake.logs)


def score_trip_request_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores the trip-request feed as a stream until it is caught up, then
    returns every result the stream has written for the current model."""
    model = serving_model(spark, source_dir)
    sinks = trip_stream_sinks(spark, source_dir, forest.model_version(model))
    start_trip_request_stream(
        spark, feed_path(source_dir, inputs.TRIP_REQUESTS_TABLE), model, sinks
    )
    return read_sink(spark, sinks.results, SCORE_COLUMNS, SCORE_SCHEMA)


def score_eta_request_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serves pre-trip estimates for the request feed as a stream until caught
    up, then returns every estimate written for the current model."""
    model = pretrip_model(spark, source_dir)
    sinks = eta_stream_sinks(spark, source_dir, forest.model_version(model))
    start_eta_request_stream(
        spark, feed_path(source_dir, inputs.ETA_REQUESTS_TABLE), model, sinks
    )
    return read_sink(spark, sinks.results, ETA_COLUMNS, ETA_SCHEMA)


def zone_duration_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration of reported trips per pickup zone and hour of drop-off, once
    the stream of trip requests is caught up."""
    sinks = StreamSinks(Lake.for_source(spark, source_dir).stream("zone_durations"))
    start_zone_duration_stream(spark, feed_path(source_dir, inputs.TRIP_REQUESTS_TABLE), sinks)
    sums = read_sink(spark, sinks.results, ["PULocationID", "hour_start", "n_trips", "seconds"], ZONE_HOUR_SCHEMA)
    return sums.groupBy("PULocationID", "hour_start").agg(
        F.sum("n_trips").alias("n_trips"), (F.sum("seconds") / F.sum("n_trips") / 60).alias("avg_duration")
    )


ZONE_DURATION_SQL = (
    f"WITH {PARSED_REQUESTS_CTES}, reported AS (SELECT *, {DURATION_SQL} AS duration_minutes FROM parsed WHERE accepted) "
    "SELECT PULocationID, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, count(*) AS n_trips, "
    f"avg(duration_minutes) AS avg_duration FROM reported WHERE {COMPLETE_ROW_SQL} AND {VALID_ROW_SQL} GROUP BY ALL"
)
