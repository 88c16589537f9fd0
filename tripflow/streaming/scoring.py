"""Continuous scoring of trip requests and pre-trip requests, and running zone
averages of reported trips.

The scoring streams read their feed as files arrive, collapse redelivered request
ids with streaming de-duplication (no watermark: a copy is recognised however
late it arrives, so the state holds every id seen — use the RocksDB state
store for large feeds), score each micro-batch with a model loaded once, and
write the results of a micro-batch into a folder named after the batch id.
Requests and estimates are appended to logs that batch jobs write as well.

Exactly-once: a micro-batch that is re-run after a failure has the same
offsets and the same de-duplication state. Its result folder is replaced, and a
log takes each key once, so a restart from the checkpoint loses no request
and writes none twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators.analytics import zone_hour_sums
from ..operators.cleaning import valid_trips
from ..operators.requests import accepted_requests, parse_request_rows, rejected_requests
from ..plans.serving import (
    ETA_COLUMNS,
    PREDICTION_KEYS,
    SCORE_COLUMNS,
    trip_log_rows,
    prediction_log_rows,
    score_accepted,
    score_eta,
)
from ..schema import ETA_REQUEST_SCHEMA, REQUEST_SCHEMA, TRIP_COLUMNS
from ..sources.logs import append_new_keys
from ..sources.sinks import read_parquet_if_exists

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamSinks:
    """Result and checkpoint folders of one stream, and the logs it appends to.

    ``logs`` is the folder of logs that the stream shares with batch jobs and
    other streams; without one it keeps its own.
    """

    root: str
    logs: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    def log(self, name: str) -> str:
        return f"{self.logs or self.root + '/logs'}/{name}"


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Replaces the folder of one micro-batch, making a re-run batch idempotent."""
    frame.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _use_rocksdb_state_if_unset(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _read_feed(
    spark: SparkSession,
    schema,
    feed_dir: str,
    file_pattern: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``feed_dir``.

    ``file_pattern`` restricts the stream to matching file names, for a
    folder that holds other tables as well.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _run(query_builder, available_now: bool):
    writer = query_builder
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start_trip_request_stream(
    spark: SparkSession,
    feed_dir: str,
    model: PipelineModel,
    sinks: StreamSinks,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Scores trip requests as their files arrive.

    Each micro-batch quarantines rejected requests, logs accepted trips with
    their exact duration, scores them and logs the estimates.  With
    ``available_now`` the call processes everything present and returns once
    done; otherwise the query keeps running and is returned.
    """
    _use_rocksdb_state_if_unset(spark)
    stream = _read_feed(spark, REQUEST_SCHEMA, feed_dir, file_pattern, max_files_per_trigger)
    # Streaming de-duplication keys its state on the request id alone.
    parsed = parse_request_rows(stream).dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_new_keys(rejected_requests(batch), sinks.log("quarantine"), ["request_id"])
            accepted = accepted_requests(batch)
            append_new_keys(trip_log_rows(accepted), sinks.log("trip_log"), ["request_id"])
            scores = score_accepted(model, accepted).persist()
            try:
                _write_batch(scores.select(*SCORE_COLUMNS), sinks.results, batch_id)
                append_new_keys(prediction_log_rows(scores), sinks.log("trip_predictions"), PREDICTION_KEYS)
            finally:
                scores.unpersist()
        finally:
            batch.unpersist()

    builder = parsed.writeStream.foreachBatch(process).option("checkpointLocation", sinks.checkpoint)
    return _run(builder, available_now)


def start_eta_request_stream(
    spark: SparkSession,
    feed_dir: str,
    model: PipelineModel,
    sinks: StreamSinks,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Serves pre-trip estimates as request files arrive, logging each estimate.

    Request ids already seen in earlier micro-batches are dropped by the
    streaming de-duplication before scoring.
    """
    _use_rocksdb_state_if_unset(spark)
    stream = _read_feed(spark, ETA_REQUEST_SCHEMA, feed_dir, file_pattern, max_files_per_trigger)
    unique = stream.dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        scores = score_eta(model, batch).persist()
        try:
            _write_batch(scores.select(*ETA_COLUMNS), sinks.results, batch_id)
            append_new_keys(prediction_log_rows(scores), sinks.log("eta_predictions"), PREDICTION_KEYS)
        finally:
            scores.unpersist()

    builder = unique.writeStream.foreachBatch(process).option("checkpointLocation", sinks.checkpoint)
    return _run(builder, available_now)


def start_zone_duration_stream(
    spark: SparkSession,
    feed_dir: str,
    sinks: StreamSinks,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Sums up reported trips per pickup zone and hour of drop-off.

    Each micro-batch writes the sums of its own valid trips; those of all batches
    add up to the totals, so late trips still count in their hour.
    """
    _use_rocksdb_state_if_unset(spark)
    stream = _read_feed(spark, REQUEST_SCHEMA, feed_dir, None, max_files_per_trigger)
    parsed = parse_request_rows(stream).dropDuplicates(["request_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        trips = valid_trips(accepted_requests(batch).select(*TRIP_COLUMNS))
        _write_batch(zone_hour_sums(trips), sinks.results, batch_id)

    return _run(parsed.writeStream.foreachBatch(process).option("checkpointLocation", sinks.checkpoint), available_now)


def read_sink(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """All rows a stream has written to one sink, without the batch folder column."""
    df = read_parquet_if_exists(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*columns)
