"""Trip validation, silver shaping, and IQR capping or filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import calendar_parts, duration_minutes
from ..schema import DROPOFF, LABEL, PICKUP, SILVER_COLUMNS

MAX_DISTANCE = 200.0


def is_present(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor, for floating columns, NaN."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when no column of the row is NULL or NaN."""
    cols = columns or df.columns
    return reduce(lambda a, b: a & b, [is_present(df, c) for c in cols])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows without a NULL or NaN in any column, even one dropped later."""
    return df.na.drop(how="any", subset=columns)


def with_duration(df: DataFrame) -> DataFrame:
    """Adds ``duration_minutes`` from the two trip times cut to whole seconds."""
    return df.withColumn(LABEL, duration_minutes(PICKUP, DROPOFF))


def is_valid_trip(max_distance: float = MAX_DISTANCE) -> Column:
    """0 < distance < max, duration > 0 and at least one passenger; all strict."""
    d = F.col("trip_distance")
    return (
        (d > 0)
        & (d < F.lit(max_distance))
        & (F.col(LABEL) > 0)
        & (F.col("passenger_count") > 0)
    )


def filter_valid_trips(df: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    return df.where(is_valid_trip(max_distance))


def valid_trips(trips: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Complete trips with positive distance under ``max_distance``, positive
    duration and at least one passenger, with ``duration_minutes`` added.

    Completeness runs first: ``NaN > 0`` is true in Spark, so a NaN distance
    would otherwise pass the range test.
    """
    return filter_valid_trips(with_duration(drop_incomplete(trips)), max_distance)


def invalid_trips(trips: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The trips that :func:`valid_trips` drops, with all ``reasons``: ``missing``
    (a NULL or NaN in any column), ``distance``, ``duration`` and ``passengers``.
    A missing value is not judged further, the others of its row are."""
    d = F.col("trip_distance")
    reasons = {
        "missing": ~is_complete(trips),
        "distance": is_present(trips, "trip_distance") & ((d <= 0) | (d >= F.lit(max_distance))),
        "duration": duration_minutes(PICKUP, DROPOFF) <= 0,
        "passengers": F.col("passenger_count") <= 0,
    }
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()]))
    return trips.withColumn("reasons", found).where(F.size("reasons") > 0)


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Hour, Sunday-first day of week and month of drop-off, then of pickup."""
    return df.withColumns({**calendar_parts("dropoff", DROPOFF), **calendar_parts("pickup", PICKUP)})


def to_silver_shape(valid: DataFrame) -> DataFrame:
    """The 18 silver columns of valid trips, before capping."""
    return with_calendar_parts(valid).select(*SILVER_COLUMNS)


Fences = dict[str, tuple[float, float]]


def cap_to_fences(df: DataFrame, fences: Fences) -> DataFrame:
    """Moves values outside ``(lo, hi)`` onto the nearer fence; row count unchanged.

    ``when`` is used rather than ``least``/``greatest``, which would turn a
    NULL into a fence value.  A NULL fence (empty input) leaves the column as is.
    """
    exprs = {}
    for name, (lo, hi) in fences.items():
        c = F.col(name)
        if lo is None or hi is None:
            continue
        exprs[name] = F.when(c > F.lit(hi), F.lit(hi)).when(c < F.lit(lo), F.lit(lo)).otherwise(c)
    return df.withColumns(exprs) if exprs else df


def filter_to_fences(df: DataFrame, fences: Fences) -> DataFrame:
    """Keeps rows whose values all lie within their fences, ends included."""
    conds = [F.col(name).between(F.lit(lo), F.lit(hi)) for name, (lo, hi) in fences.items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df
