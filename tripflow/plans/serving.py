"""Serving jobs: validating trip requests, training the models the service
uses, batch scoring, and the logs that record what was served.

Models are saved as whole pipelines that carry their feature preparation and
version, and each scoring run loads its model once.  Logs are append-only and
keyed, so a rerun after an interruption never writes a request twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import cyclical_sql, duration_precise
from ..operators import forest
from ..operators.cleaning import valid_trips
from ..operators.features import assign_split
from ..operators.requests import (
    accepted_requests,
    parse_requests,
    rejected_requests,
    serving_features,
    validation_summary,
    with_exact_duration,
)
from ..schema import (
    BASE_FEATURES,
    DROPOFF,
    LABEL,
    PICKUP,
    PRETRIP_FEATURES,
    SERVING_FEATURES,
    TRIP_COLUMNS,
    TRIP_FIELDS,
)
from ..sources.logs import append_new_keys, read_log
from ..sources.sinks import next_run, write_run
from . import inputs, lakehouse, medallion
from .layout import Lake

SERVING_MODEL = "serving"
PRETRIP_MODEL = "pretrip"

# Feature preparation saved with the serving model: the cyclical encodings are
# derived from the raw trip times inside the model, so a request needs only
# its typed trip fields.
SERVING_PREP_SQL = (
    "SELECT *, "
    + ", ".join(cyclical_sql("pickup", PICKUP) + cyclical_sql("dropoff", DROPOFF))
    + " FROM __THIS__"
)


def new_model_version(kind: str) -> str:
    """A fresh version text: model kind, UTC training time and a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{kind}-{now}-{uuid.uuid4().hex[:8]}"


def _load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    try:
        spark.read.text(f"{path}/metadata").limit(1).collect()
    except AnalysisException:
        return None
    return forest.load(path)


# -- trip requests ----------------------------------------------------------


def staged_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parses and de-duplicates the requests once, writing them to staging, so
    that every sink below reads typed rows instead of re-parsing JSON."""
    lake = Lake.for_source(spark, source_dir)
    path = write_run(parse_requests(inputs.trip_requests(spark, source_dir)), lake.staging("trip_requests_parsed"))
    return spark.read.parquet(path)


def parse_trip_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trip records of the complete, well-typed requests, one per request id."""
    return accepted_requests(parse_requests(inputs.trip_requests(spark, source_dir)))


def quarantine_bad_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected requests with their raw body, also appended to the quarantine log."""
    lake = Lake.for_source(spark, source_dir)
    rejected = rejected_requests(staged_requests(spark, source_dir))
    append_new_keys(rejected, lake.log("quarantine"), ["request_id"])
    return rejected


def request_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, distinct requests, accepted and rejected requests."""
    return validation_summary(inputs.trip_requests(spark, source_dir))


def request_serving_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22 serving features of each accepted request."""
    return serving_features(parse_trip_requests(spark, source_dir))


def trip_log_rows(accepted: DataFrame) -> DataFrame:
    """Trip-log rows: request id, the 20 typed fields and the exact duration."""
    return with_exact_duration(accepted).select("request_id", *TRIP_COLUMNS, LABEL)


def append_trip_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends accepted requests with their exact duration to the trip log.

    Returns the log rows of this input's accepted requests: on a first run the
    rows just appended; on a rerun the rows an earlier run appended, since no
    request id is appended twice.
    """
    lake = Lake.for_source(spark, source_dir)
    rows = trip_log_rows(accepted_requests(staged_requests(spark, source_dir)))
    log_path = lake.log("trip_log")
    append_new_keys(rows, log_path, ["request_id"])
    return read_log(spark, log_path, rows.schema).join(rows.select("request_id"), "request_id", "left_semi")


def train_serving_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains the serving forest on the 22 serving features of valid trips.

    The cyclical features are computed by a SQL stage saved inside the model,
    and the model stamps its estimates with a new version text.
    """
    lake = Lake.for_source(spark, source_dir)
    version = new_model_version(SERVING_MODEL)
    rows = assign_split(valid_trips(inputs.trips(spark, source_dir)))
    split_path = write_run(rows, lake.staging("serving_split"), partition_by=["split"])
    train = spark.read.parquet(split_path + "/split=train")
    test = spark.read.parquet(split_path + "/split=test")
    result = medallion.train_and_evaluate(
        train,
        test,
        SERVING_FEATURES,
        prep_statement=SERVING_PREP_SQL,
        model_version=version,
        model_path=next_run(lake.model(SERVING_MODEL)),
    )
    return result.metrics.withColumn("model_version", F.lit(version))


def serving_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The saved serving model, trained first when none has been saved yet."""
    lake = Lake.for_source(spark, source_dir)
    model = _load_model(spark, lake.model(SERVING_MODEL))
    if model is None:
        train_serving_model(spark, source_dir).collect()
        model = forest.load(lake.model(SERVING_MODEL))
    return model


def score_accepted(model: PipelineModel, accepted: DataFrame) -> DataFrame:
    """``(request_id, observed_duration, estimated_duration, model_version,
    inputs)`` for accepted requests, ``inputs`` holding the 22 served features."""
    scored = forest.score(model, accepted)
    return scored.select(
        "request_id",
        duration_precise(PICKUP, DROPOFF).alias("observed_duration"),
        forest.PREDICTION,
        forest.VERSION_COLUMN,
        F.struct(*[F.col(c).cast("double").alias(c) for c in SERVING_FEATURES]).alias("inputs"),
    )


# A retrained model logs its own estimates of a request once more.
PREDICTION_KEYS = ["request_id", forest.VERSION_COLUMN]


def prediction_log_rows(scores: DataFrame) -> DataFrame:
    """Rows of a prediction log: request, time of the estimate, inputs, estimate, version."""
    return scores.select(
        "request_id",
        F.current_timestamp().alias("predicted_at"),
        "inputs",
        forest.PREDICTION,
        forest.VERSION_COLUMN,
    )


SCORE_COLUMNS = ["request_id", "observed_duration", forest.PREDICTION, forest.VERSION_COLUMN]


def score_trip_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch scoring: validate, quarantine, log trips, estimate and log estimates.

    One row per accepted request id with the observed duration (to the
    microsecond) and the saved serving model's estimate and version.
    """
    lake = Lake.for_source(spark, source_dir)
    model = serving_model(spark, source_dir)
    parsed = staged_requests(spark, source_dir)
    append_new_keys(rejected_requests(parsed), lake.log("quarantine"), ["request_id"])
    accepted = accepted_requests(parsed)
    append_new_keys(trip_log_rows(accepted), lake.log("trip_log"), ["request_id"])
    scores_path = write_run(score_accepted(model, accepted), lake.staging("trip_request_scores"))
    scores = spark.read.parquet(scores_path)
    append_new_keys(prediction_log_rows(scores), lake.log("trip_predictions"), PREDICTION_KEYS)
    return scores.select(*SCORE_COLUMNS)


def accuracy_by_version(scores: DataFrame) -> DataFrame:
    """``(model_version, n, rmse, mae, bias)`` of estimates against observed durations."""
    err = F.col(forest.PREDICTION) - F.col("observed_duration")
    return scores.groupBy(forest.VERSION_COLUMN).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )


def serving_accuracy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the served estimates against observed durations, per model version."""
    return accuracy_by_version(score_trip_requests(spark, source_dir))


# -- pre-trip estimates -----------------------------------------------------


def pretrip_rows(silver: DataFrame) -> DataFrame:
    """The six pre-trip fields of silver rows, with the label.

    ``day_of_week`` counts Monday = 0 … Sunday = 6, derived from silver's
    Sunday-first pickup day.
    """
    return silver.select(
        "trip_distance",
        "pickup_hour",
        ((F.col("pickup_dayofweek") + 5) % 7).alias("day_of_week"),
        "passenger_count",
        "PULocationID",
        "DOLocationID",
        LABEL,
    )


def train_pretrip_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains the forest for advance estimates on the six pre-trip fields."""
    lake = Lake.for_source(spark, source_dir)
    version = new_model_version(PRETRIP_MODEL)
    split = lakehouse.split_layers(spark, source_dir)
    train, test = (pretrip_rows(split.where(F.col("split") == side)) for side in ("train", "test"))
    result = medallion.train_and_evaluate(
        train, test, PRETRIP_FEATURES, model_version=version, model_path=next_run(lake.model(PRETRIP_MODEL))
    )
    return result.metrics.withColumn("model_version", F.lit(version))


def pretrip_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The saved pre-trip model, trained first when none has been saved yet."""
    lake = Lake.for_source(spark, source_dir)
    model = _load_model(spark, lake.model(PRETRIP_MODEL))
    if model is None:
        train_pretrip_model(spark, source_dir).collect()
        model = forest.load(lake.model(PRETRIP_MODEL))
    return model


def scorable_eta_requests(requests: DataFrame) -> DataFrame:
    """One row per request id whose six fields are all present; no range checks."""
    present = F.lit(True)
    for c in PRETRIP_FEATURES:
        present = present & F.col(c).isNotNull()
    return requests.where(present).dropDuplicates(["request_id"])


def score_eta(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``(request_id, requested_at, estimated_duration, model_version, inputs)``."""
    scored = forest.score(model, scorable_eta_requests(requests))
    return scored.select(
        "request_id",
        "requested_at",
        forest.PREDICTION,
        forest.VERSION_COLUMN,
        F.struct(*[F.col(c) for c in PRETRIP_FEATURES]).alias("inputs"),
    )


ETA_COLUMNS = ["request_id", "requested_at", forest.PREDICTION, forest.VERSION_COLUMN]


def _scored_eta(spark: SparkSession, source_dir: str) -> tuple[DataFrame, str]:
    lake = Lake.for_source(spark, source_dir)
    model = pretrip_model(spark, source_dir)
    path = write_run(score_eta(model, inputs.eta_requests(spark, source_dir)), lake.staging("eta_scores"))
    scores = spark.read.parquet(path)
    log_path = lake.log("eta_predictions")
    append_new_keys(prediction_log_rows(scores), log_path, PREDICTION_KEYS)
    return scores, log_path


def score_eta_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-trip estimates, one per scorable request, also appended to the log."""
    scores, _ = _scored_eta(spark, source_dir)
    return scores.select(*ETA_COLUMNS)


def log_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prediction-log rows of this input's pre-trip estimates.

    A rerun with the same model appends nothing and returns the rows logged
    before.
    """
    scores, log_path = _scored_eta(spark, source_dir)
    log = read_log(spark, log_path, prediction_log_rows(scores).schema)
    keys = scores.select("request_id", forest.VERSION_COLUMN)
    return log.join(keys, ["request_id", forest.VERSION_COLUMN], "left_semi").select(
        "request_id", "predicted_at", "inputs", forest.PREDICTION, forest.VERSION_COLUMN
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the request jobs, written from the
# acceptance rules with DuckDB's own JSON functions, over the raw tables
# registered as views under their own names.
# ---------------------------------------------------------------------------

_INT_FIELDS = {n for n, t in TRIP_FIELDS if t.typeName() == "integer"}
_DOUBLE_FIELDS = {n for n, t in TRIP_FIELDS if t.typeName() == "double"}
_TS_SQL_PATTERN = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?)"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _typed_field_sql(name: str) -> str:
    t = f"t_{name}"
    s = f"s_{name}"
    if name in _INT_FIELDS:
        num = f"TRY_CAST({s} AS DOUBLE)"
        text = f"trim({s})"
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {num} = floor({num}) "
            f"AND {num} BETWEEN -2147483648 AND 2147483647 THEN CAST({num} AS INTEGER) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+(\\.0*)?') "
            f"AND TRY_CAST(regexp_replace({text}, '\\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(regexp_replace({text}, '\\.0*$', '') AS INTEGER) END AS {name}"
        )
    if name in _DOUBLE_FIELDS:
        text = f"trim({s})"
        return (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({text} AS DOUBLE) "
            f"END AS {name}"
        )
    if name in (PICKUP, DROPOFF):
        return (
            f"CASE WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '{_TS_SQL_PATTERN}') THEN "
            f"TRY_CAST(regexp_extract({s}, '{_TS_SQL_PATTERN}', 1) || ' ' || "
            f"regexp_extract({s}, '{_TS_SQL_PATTERN}', 2) AS TIMESTAMP) END AS {name}"
        )
    return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END AS {name}"


PARSED_REQUESTS_CTES = (
    "src AS (SELECT DISTINCT request_id, received_at, body FROM trip_requests), "
    "docs AS (SELECT request_id, received_at, body, "
    "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc "
    "FROM src), "
    "fields AS (SELECT request_id, received_at, body, doc IS NOT NULL AS is_object, "
    + ", ".join(
        f"json_type(doc, '$.{n}') AS t_{n}, json_extract_string(doc, '$.{n}') AS s_{n}"
        for n in TRIP_COLUMNS
    )
    + " FROM docs), "
    "typed AS (SELECT request_id, received_at, body, is_object, "
    + ", ".join(_typed_field_sql(n) for n in TRIP_COLUMNS)
    + " FROM fields), "
    "parsed AS (SELECT *, is_object AND "
    + " AND ".join(f"{n} IS NOT NULL" for n in TRIP_COLUMNS)
    + " AS accepted FROM typed)"
)

PARSE_TRIP_REQUESTS_SQL = (
    f"WITH {PARSED_REQUESTS_CTES} SELECT request_id, received_at, "
    + ", ".join(TRIP_COLUMNS)
    + " FROM parsed WHERE accepted"
)

QUARANTINE_BAD_REQUESTS_SQL = (
    f"WITH {PARSED_REQUESTS_CTES} SELECT request_id, received_at, body FROM parsed WHERE NOT accepted"
)

REQUEST_VALIDATION_SUMMARY_SQL = (
    f"WITH {PARSED_REQUESTS_CTES} SELECT "
    "(SELECT count(*) FROM trip_requests) AS n_deliveries, count(*) AS n_requests, "
    "count(*) FILTER (WHERE accepted) AS n_accepted, count(*) FILTER (WHERE NOT accepted) AS n_rejected "
    "FROM parsed"
)


def _serving_features_sql() -> str:
    cols = [f"CAST({c} AS DOUBLE) AS {c}" for c in BASE_FEATURES]
    for end, ts in (("pickup", PICKUP), ("dropoff", DROPOFF)):
        cols += [
            f"sin(2 * pi() * hour({ts}) / 24) AS {end}_hour_sin",
            f"cos(2 * pi() * hour({ts}) / 24) AS {end}_hour_cos",
            f"sin(2 * pi() * (isodow({ts}) - 1) / 7) AS {end}_day_sin",
            f"cos(2 * pi() * (isodow({ts}) - 1) / 7) AS {end}_day_cos",
            f"sin(2 * pi() * (month({ts}) - 1) / 12) AS {end}_month_sin",
            f"cos(2 * pi() * (month({ts}) - 1) / 12) AS {end}_month_cos",
        ]
    return f"WITH {PARSED_REQUESTS_CTES} SELECT request_id, " + ", ".join(cols) + " FROM parsed WHERE accepted"


REQUEST_SERVING_FEATURES_SQL = _serving_features_sql()

APPEND_TRIP_LOG_SQL = (
    f"WITH {PARSED_REQUESTS_CTES} SELECT request_id, "
    + ", ".join(TRIP_COLUMNS)
    + ", date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 "
    "AS duration_minutes FROM parsed WHERE accepted"
)
