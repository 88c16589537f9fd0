"""Grouped duration statistics: by category, pickup hour, payment type and zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DROPOFF, LABEL


def avg_duration_by_category(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(dimension, value, avg_duration, n_trips)`` for each column separately.

    Values are rendered as text (integers in plain decimal, strings as stored).
    """
    return _by_value(df, columns, avg_duration=F.avg(LABEL), n_trips=F.count("*"))


def _by_value(df: DataFrame, columns: list[str], **aggregates: Column) -> DataFrame:
    """``dimension``, ``value`` and the aggregates for each value of each column.

    One grouping-sets aggregate with a set per column: a single scan whose
    rows are expanded once per set and combined map-side.  ``grouping()``
    tells the real NULL group of a column from the rows of other sets.
    """
    grouped = df.groupingSets([[c] for c in columns], *columns).agg(
        *[a.alias(name) for name, a in aggregates.items()],
        *[F.grouping(c).alias(f"g{i}") for i, c in enumerate(columns)],
    )
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(columns))):
        in_set = F.col(f"g{i}") == 0
        dimension = F.when(in_set, F.lit(c)).otherwise(dimension)
        value = F.when(in_set, F.col(c).cast("string")).otherwise(value)
    return grouped.select(dimension.alias("dimension"), value.alias("value"), *aggregates)


def durations_by_category_and_top_zones(df: DataFrame, categories: list[str], zones: list[str], k: int = 20) -> DataFrame:
    """The rows of :func:`avg_duration_by_category` for the ``categories``, and
    in the same shape those of :func:`top_zones_by_duration` for each of the
    ``zones`` columns, all from one scan.

    Only one row for each zone reaches the ranking.
    """
    means = _by_value(
        df, categories + zones, avg_duration=F.avg(LABEL), n_trips=F.count("*"), by_seconds=_mean_of_seconds()
    )
    best_first = Window.partitionBy("dimension").orderBy(
        F.col("by_seconds").desc(), F.expr("try_cast(value AS BIGINT)").asc_nulls_first()
    )
    is_zone = F.col("dimension").isin(zones)
    return (
        means.withColumn("rank", F.row_number().over(best_first))
        .where(~is_zone | (F.col("rank") <= k))
        .select("dimension", "value", F.when(is_zone, F.col("by_seconds")).otherwise(F.col("avg_duration")).alias("avg_duration"), "n_trips")
    )


def avg_duration_by_hour(silver: DataFrame, hour_col: str = "pickup_hour") -> DataFrame:
    """Peak-hour profile: ``(pickup_hour, avg_duration)`` ordered by hour."""
    return silver.groupBy(hour_col).agg(F.avg(LABEL).alias("avg_duration")).orderBy(hour_col)


def payment_analysis(silver: DataFrame) -> DataFrame:
    """``(payment_type, total_trips, avg_duration)`` per payment type."""
    return (
        silver.groupBy("payment_type")
        .agg(F.count("*").alias("total_trips"), F.avg(LABEL).alias("avg_duration"))
        .orderBy("payment_type")
    )


def zone_pair_durations(silver: DataFrame) -> DataFrame:
    """Trip count and mean duration per pair of pickup and drop-off zone."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        F.count("*").alias("n_trips"), F.avg(LABEL).alias("avg_duration")
    )


def zone_hour_sums(trips: DataFrame) -> DataFrame:
    """Number and whole seconds of trips per pickup zone and hour of drop-off.
    Such sums of parts of the trips add up to those of all."""
    into_hour = f"make_dt_interval(0, 0, minute({DROPOFF}), extract(SECOND FROM {DROPOFF}))"
    return trips.groupBy("PULocationID", F.expr(f"{DROPOFF} - {into_hour}").alias("hour_start")).agg(
        F.count("*").alias("n_trips"), F.sum(F.round(F.col(LABEL) * 60).cast("bigint")).alias("seconds")
    )


def _mean_of_seconds() -> Column:
    return F.sum(F.round(F.col(LABEL) * 60).cast("bigint")) / F.count(LABEL) / 60


def top_zones_by_duration(df: DataFrame, zone_col: str, k: int = 20) -> DataFrame:
    """The ``k`` zones with the highest mean duration, ties to the smaller zone.

    The group-by combines map-side, so a zone holding a large share of the
    trips costs one partial row per task; the top-k is a per-task top-n.
    Whole seconds are summed as integers, so equal means are exactly equal.
    """
    return (
        df.groupBy(zone_col)
        .agg(_mean_of_seconds().alias("avg_duration"))
        .orderBy(F.col("avg_duration").desc(), F.col(zone_col).asc_nulls_first())
        .limit(k)
    )
