"""Validation of received trip requests and the features the scoring service uses.

Requests arrive as raw JSON bodies, possibly delivered more than once under the
same ``request_id``.  Parsing is a narrow projection done where the rows are
read; only then are copies collapsed by ``request_id``, so the shuffle carries
typed fields — and the raw body only for rejected requests, which keep it for
inspection and replay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.requests import coerce, field_value, is_json_object, is_single_value, parse_body
from ..functions.time import cyclical_parts, duration_precise
from ..schema import BASE_FEATURES, DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_FIELDS

ACCEPTED = "accepted"


def parse_request_rows(requests: DataFrame) -> DataFrame:
    """One parsed row per delivery: receipt time, ``accepted``, the 20 typed
    trip fields (NULL unless accepted) and the raw body of rejected ones.

    A request is accepted when its body is one JSON object holding all 20
    trip fields, each coercible to its type; other fields are ignored.  This
    is a narrow projection, usable on batch and streaming frames alike.
    """
    # An unknown field may appear twice; by default that makes a body malformed.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    with_variant = requests.select(
        "request_id",
        "received_at",
        "body",
        parse_body("body").alias("_v"),
        is_single_value("body").alias("_single"),
    )
    with_fields = with_variant.select(
        "request_id",
        "received_at",
        "body",
        (is_json_object(F.col("_v")) & F.col("_single")).alias("_is_object"),
        *[field_value(F.col("_v"), name).alias(f"_f_{name}") for name, _ in TRIP_FIELDS],
    )
    typed = with_fields.select(
        "request_id",
        "received_at",
        "body",
        "_is_object",
        *[coerce(F.col(f"_f_{name}"), dtype).alias(name) for name, dtype in TRIP_FIELDS],
    )
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in TRIP_COLUMNS])
    accepted = F.col("_is_object") & F.coalesce(complete, F.lit(False))
    return typed.select(
        "request_id",
        "received_at",
        accepted.alias(ACCEPTED),
        *[F.when(accepted, F.col(n)).alias(n) for n in TRIP_COLUMNS],
        F.when(~accepted, F.col("body")).alias("body"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """One parsed row per ``request_id`` (see :func:`parse_request_rows`).

    Deliveries sharing a ``request_id`` must be identical copies, as the feed
    promises; they then collapse into one row.
    """
    parsed = parse_request_rows(requests)
    # Copies of a request are identical deliveries, so their parsed rows are
    # identical too: a whole-row distinct collapses them with a hash aggregate
    # (keys only, combined map-side), where a per-key first() over string
    # columns would force a sort-based aggregate on both sides of the shuffle.
    return parsed.dropDuplicates()


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """``(request_id, received_at, <20 typed trip fields>)`` of accepted requests."""
    return parsed.where(F.col(ACCEPTED)).select("request_id", "received_at", *TRIP_COLUMNS)


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """``(request_id, received_at, body)`` of rejected requests, body as received."""
    return parsed.where(~F.col(ACCEPTED)).select("request_id", "received_at", "body")


def validation_summary(requests: DataFrame) -> DataFrame:
    """One row: deliveries, distinct requests, accepted and rejected requests.

    Copies are counted per ``request_id`` in the same aggregate that collapses
    them, so the whole summary is one shuffle of ``(request_id, accepted)``.
    """
    per_request = (
        parse_request_rows(requests)
        .groupBy("request_id")
        .agg(F.count("*").alias("copies"), F.max(ACCEPTED).alias(ACCEPTED))
    )
    return per_request.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_deliveries"),
        F.count("*").alias("n_requests"),
        F.count_if(F.col(ACCEPTED)).alias("n_accepted"),
        F.count_if(~F.col(ACCEPTED)).alias("n_rejected"),
    )


def with_exact_duration(trips: DataFrame) -> DataFrame:
    """Adds ``duration_minutes`` to the microsecond (may be zero or negative)."""
    return trips.withColumn("duration_minutes", duration_precise(PICKUP, DROPOFF))


def serving_features(accepted: DataFrame) -> DataFrame:
    """``request_id`` and the 22 serving features of each accepted request.

    The ten trip columns as doubles, then sine and cosine of hour, ISO weekday
    and month for pickup and then drop-off.  No filtering or capping.
    """
    cyc = {**cyclical_parts("pickup", PICKUP), **cyclical_parts("dropoff", DROPOFF)}
    return accepted.select(
        "request_id",
        *[F.col(c).cast("double").alias(c) for c in BASE_FEATURES],
        *[expr.alias(name) for name, expr in cyc.items()],
    )
