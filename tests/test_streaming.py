import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tripflow.operators.requests import accepted_requests, parse_requests
from tripflow.plans import inputs, serving, streams
from tripflow.plans.layout import Lake
from tripflow.plans.serving import SCORE_COLUMNS, score_accepted, score_eta
from tripflow.schema import ETA_REQUEST_SCHEMA
from tripflow.sources.logs import read_log
from tripflow.streaming.scoring import (
    StreamSinks,
    read_sink,
    start_eta_request_stream,
    start_trip_request_stream,
)

from .compare import data_dir

SCORE_SCHEMA = "request_id bigint, observed_duration double, estimated_duration double, model_version string"


def _write_feed(df, feed_dir, parts):
    """Writes the rows as ``parts`` files, one folder write per file so the
    stream sees them as separate arrivals."""
    df = df.withColumn("_part", F.abs(F.hash("request_id")) % parts)
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(feed_dir)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_trip_stream_equals_batch_and_survives_a_replayed_batch(spark, scratch_dir):
    source = data_dir("sf0.001")
    model = serving.serving_model(spark, source)
    requests = inputs.trip_requests(spark, source)
    feed = os.path.join(scratch_dir, "feed")
    _write_feed(requests, feed, 3)
    sinks = StreamSinks(os.path.join(scratch_dir, "stream"))

    start_trip_request_stream(spark, feed, model, sinks, max_files_per_trigger=1)
    batch = score_accepted(model, accepted_requests(parse_requests(requests))).select(*SCORE_COLUMNS)
    expected = _rows(batch, SCORE_COLUMNS)
    assert _rows(read_sink(spark, sinks.results, SCORE_COLUMNS, SCORE_SCHEMA), SCORE_COLUMNS) == expected

    # Forget that the last micro-batch committed, as after a crash between the
    # sink writes and the commit; the restart re-runs it over the same offsets.
    commits = os.path.join(sinks.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    # Redeliver every request in a new file: no request id may be scored twice.
    requests.coalesce(1).write.mode("append").parquet(feed)
    start_trip_request_stream(spark, feed, model, sinks, max_files_per_trigger=1)

    again = read_sink(spark, sinks.results, SCORE_COLUMNS, SCORE_SCHEMA)
    assert _rows(again, SCORE_COLUMNS) == expected
    log = read_log(spark, sinks.log("trip_log"))
    assert log.count() == log.select("request_id").distinct().count() == len(expected)
    quarantine = read_log(spark, sinks.log("quarantine"))
    assert quarantine.count() == quarantine.select("request_id").distinct().count()


def test_eta_stream_equals_batch(spark, scratch_dir):
    source = data_dir("sf0.001")
    model = serving.pretrip_model(spark, source)
    # One more request, made up for the test, holds a NaN distance.
    odd = spark.createDataFrame([(-1, dt.datetime(2025, 3, 1), math.nan, 8, 0, 2, 100, 200)], ETA_REQUEST_SCHEMA)
    requests = inputs.eta_requests(spark, source).unionByName(odd)
    feed = os.path.join(scratch_dir, "eta_feed")
    _write_feed(requests, feed, 2)
    sinks = StreamSinks(os.path.join(scratch_dir, "eta_stream"))
    start_eta_request_stream(spark, feed, model, sinks, max_files_per_trigger=1)
    cols = ["request_id", "estimated_duration", "model_version"]
    got = _rows(spark.read.parquet(sinks.results), cols)
    assert got == _rows(score_eta(model, requests), cols)
    assert len({r[0] for r in got}) == len(got)
    assert got[0][0] == -1 and math.isfinite(got[0][1])

    # Replay the last micro-batch and redeliver every request: nothing changes.
    commits = os.path.join(sinks.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    requests.coalesce(1).write.mode("append").parquet(feed)
    start_eta_request_stream(spark, feed, model, sinks, max_files_per_trigger=1)
    assert _rows(spark.read.parquet(sinks.results), cols) == got
    logged = read_log(spark, sinks.log("eta_predictions"))
    assert logged.count() == logged.select("request_id").distinct().count() == len(got)


def test_streams_and_batch_jobs_share_their_logs(spark):
    source = data_dir("odd")
    logs = {name: Lake.for_source(spark, source).log(name) for name in ("trip_log", "trip_predictions", "quarantine")}
    scored = streams.score_trip_request_stream(spark, source)
    first = {name: read_log(spark, path).count() for name, path in logs.items()}
    assert first["trip_log"] == first["trip_predictions"] == scored.count()
    assert serving.score_trip_requests(spark, source).count() == scored.count()
    assert {name: read_log(spark, path).count() for name, path in logs.items()} == first
