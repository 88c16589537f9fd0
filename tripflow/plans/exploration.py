"""Exploration jobs over raw and cleaned trips: profiles, grouped averages, top
zones, quartiles, fences and correlations.

Each job takes a Spark session and a folder of raw tables and returns a
DataFrame.  Profiles over *uncleaned* trips keep NULL groups and zero or
negative durations, because they describe the feed as it arrives; the peak-hour
and payment profiles describe the exact silver layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import calendar_parts, cyclical_parts, duration_minutes, duration_precise
from ..operators import analytics, cleaning, profiling
from ..operators.cleaning import drop_incomplete, filter_to_fences
from ..operators.profiling import sql_text, struct_rows
from ..operators.quantiles import (
    approx_quartiles,
    collect_fences,
    exact_quartiles,
    fence_report,
    with_fences,
)
from ..schema import (
    CAPPED_COLUMNS,
    CATEGORY_COLUMNS,
    CORRELATION_COLUMNS,
    DROPOFF,
    LABEL,
    PICKUP,
    TRIP_COLUMNS,
)
from . import inputs
from .medallion import build_silver


def silver_exact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the exact silver layer, computed in-plan without writing it."""
    return build_silver(inputs.trips(spark, source_dir), exact=True).silver


def avg_duration_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean duration and trip count per value of vendor, rate code, flag and
    payment type, over uncleaned trips; NULL is its own group."""
    return analytics.avg_duration_by_category(
        inputs.trips_with_duration(spark, source_dir), CATEGORY_COLUMNS
    )


def avg_duration_by_pickup_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak-hour profile of the exact silver layer."""
    return analytics.avg_duration_by_hour(silver_exact_rows(spark, source_dir))


def payment_type_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trip count and mean capped duration per payment type."""
    return analytics.payment_analysis(silver_exact_rows(spark, source_dir))


def zone_pair_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trip count and mean capped duration per pickup and drop-off zone."""
    return analytics.zone_pair_durations(silver_exact_rows(spark, source_dir))


def top_pickup_zones_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 pickup zones with the longest mean duration over uncleaned trips."""
    return analytics.top_zones_by_duration(inputs.trips_with_duration(spark, source_dir), "PULocationID")


def top_dropoff_zones_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 drop-off zones with the longest mean duration over uncleaned trips."""
    return analytics.top_zones_by_duration(inputs.trips_with_duration(spark, source_dir), "DOLocationID")


def trip_table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of raw, complete and valid trips."""
    return profiling.table_shape(inputs.trips(spark, source_dir))


def trip_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per raw trip column (NaN is a value)."""
    return profiling.null_counts(inputs.trips(spark, source_dir))


def silver_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and NaN counts per exact-silver column; all must be zero."""
    return profiling.null_nan_audit(silver_exact_rows(spark, source_dir))


def trip_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each raw column."""
    return profiling.column_summary(inputs.trips(spark, source_dir))


def distinct_trip_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ``trip_distance`` values of raw trips, NULL counted once."""
    return profiling.distinct_count(inputs.trips(spark, source_dir), "trip_distance")


def trip_quartiles_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of the six capped columns over valid trips."""
    return exact_quartiles(cleaning.valid_trips(inputs.trips(spark, source_dir)), CAPPED_COLUMNS)


def trip_quartiles_approx(spark: SparkSession, source_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Sketch quartiles (rank error ``rel_error``) of the six capped columns."""
    return approx_quartiles(cleaning.valid_trips(inputs.trips(spark, source_dir)), CAPPED_COLUMNS, rel_error)


def iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact IQR fences of the six capped columns and the valid trips outside them."""
    valid = cleaning.valid_trips(inputs.trips(spark, source_dir))
    fitted = with_fences(exact_quartiles(valid, CAPPED_COLUMNS)).collect()
    return fence_report(valid, fitted).select(
        "column_name", "q1", "q3", "lo", "hi", "n_below", "n_above"
    )


def trip_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of duration and the twelve numeric trip columns."""
    return profiling.correlation_matrix(inputs.trips_with_duration(spark, source_dir), CORRELATION_COLUMNS)


def trip_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw trips in a total order over all columns."""
    return profiling.preview(inputs.trips(spark, source_dir), n)


def drop_incomplete_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips without a NULL or NaN in any column."""
    return drop_incomplete(inputs.trips(spark, source_dir))


def valid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete, plausible trips with their duration."""
    return cleaning.valid_trips(inputs.trips(spark, source_dir))


def trip_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's duration from whole seconds and to the microsecond."""
    return inputs.trips(spark, source_dir).select(
        PICKUP,
        DROPOFF,
        duration_minutes(PICKUP, DROPOFF).alias(LABEL),
        duration_precise(PICKUP, DROPOFF).alias("duration_precise"),
    )


def trip_calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour, both day-of-week numberings and month of pickup and drop-off."""
    parts = {**calendar_parts("pickup", PICKUP, iso=True), **calendar_parts("dropoff", DROPOFF, iso=True)}
    return inputs.trips(spark, source_dir).select(
        PICKUP, DROPOFF, *[c.alias(n) for n, c in parts.items()]
    )


def cyclical_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sine and cosine of hour, ISO weekday and month for both trip ends."""
    parts = {**cyclical_parts("pickup", PICKUP), **cyclical_parts("dropoff", DROPOFF)}
    return inputs.trips(spark, source_dir).select(
        PICKUP, DROPOFF, *[c.alias(n) for n, c in parts.items()]
    )


def iqr_filter_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips whose duration and distance both lie within their exact fences."""
    valid = cleaning.valid_trips(inputs.trips(spark, source_dir))
    values = collect_fences(with_fences(exact_quartiles(valid, [LABEL, "trip_distance"])))
    return filter_to_fences(valid, values).select(*TRIP_COLUMNS, LABEL)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# raw tables registered as views under their own names.  Tests compare each
# job with its text.
# ---------------------------------------------------------------------------

_DOUBLE_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

DURATION_SQL = (
    "(epoch(date_trunc('second', tpep_dropoff_datetime))"
    " - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0"
)

# DuckDB 2.0 keeps NaN rows under ``WHERE NOT isnan(x)`` on Parquet input, so
# the SQL text tests NaN through the value's text form instead.
def _not_nan_sql(expr: str) -> str:
    return f"CAST({expr} AS VARCHAR) NOT IN ('nan', '-nan')"


COMPLETE_ROW_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in TRIP_COLUMNS] + [_not_nan_sql(c) for c in _DOUBLE_COLUMNS]
)

VALID_ROW_SQL = (
    "trip_distance > 0 AND trip_distance < 200 AND duration_minutes > 0 AND passenger_count > 0"
)

TRIPS_WITH_DURATION_CTE = f"trips_d AS (SELECT *, {DURATION_SQL} AS duration_minutes FROM taxi_trips)"

VALID_TRIPS_CTE = (
    f"{TRIPS_WITH_DURATION_CTE}, "
    f"valid AS (SELECT * FROM trips_d WHERE {COMPLETE_ROW_SQL} AND {VALID_ROW_SQL})"
)


def _exact_quartiles_ctes(source: str, columns: list[str]) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM {source}" for c in columns
    )
    return (
        f"long_values AS ({unions}), "
        "ranked AS (SELECT column_name, x, "
        "count(*) OVER (PARTITION BY column_name ORDER BY x "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, "
        "count(*) OVER (PARTITION BY column_name) AS n FROM long_values), "
        "quartiles AS (SELECT column_name, "
        "min(x) FILTER (WHERE cum * 4 >= n) AS q1, "
        "min(x) FILTER (WHERE cum * 4 >= n * 2) AS median, "
        "min(x) FILTER (WHERE cum * 4 >= n * 3) AS q3 "
        "FROM ranked GROUP BY column_name), "
        "fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles)"
    )


def _capped_sql(c: str) -> str:
    lo = f"(SELECT lo FROM fences WHERE column_name = '{c}')"
    hi = f"(SELECT hi FROM fences WHERE column_name = '{c}')"
    return f"CASE WHEN {c} > {hi} THEN {hi} WHEN {c} < {lo} THEN {lo} ELSE {c} END AS {c}"


def _silver_select() -> str:
    parts = {
        "dropoff_hour": "CAST(hour(tpep_dropoff_datetime) AS INTEGER)",
        "dropoff_dayofweek": "CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER)",
        "dropoff_month": "CAST(month(tpep_dropoff_datetime) AS INTEGER)",
        "pickup_hour": "CAST(hour(tpep_pickup_datetime) AS INTEGER)",
        "pickup_dayofweek": "CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER)",
        "pickup_month": "CAST(month(tpep_pickup_datetime) AS INTEGER)",
    }
    cols = []
    for c in [
        "VendorID",
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "tip_amount",
        "tolls_amount",
        "congestion_surcharge",
        "Airport_fee",
        LABEL,
    ]:
        cols.append(_capped_sql(c) if c in CAPPED_COLUMNS else c)
    cols += [f"{expr} AS {name}" for name, expr in parts.items()]
    return "SELECT " + ", ".join(cols) + " FROM valid"


SILVER_EXACT_CTES = (
    f"{VALID_TRIPS_CTE}, {_exact_quartiles_ctes('valid', CAPPED_COLUMNS)}, silver AS ({_silver_select()})"
)

SILVER_EXACT_SQL = f"WITH {SILVER_EXACT_CTES} SELECT * FROM silver"

AVG_DURATION_BY_CATEGORY_SQL = f"WITH {TRIPS_WITH_DURATION_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS dimension, CAST({c} AS VARCHAR) AS value, avg(duration_minutes) AS avg_duration, "
    f"count(*) AS n_trips FROM trips_d GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)

AVG_DURATION_BY_PICKUP_HOUR_SQL = (
    f"WITH {SILVER_EXACT_CTES} SELECT pickup_hour, avg(duration_minutes) AS avg_duration "
    "FROM silver GROUP BY pickup_hour ORDER BY pickup_hour"
)

PAYMENT_TYPE_ANALYSIS_SQL = (
    f"WITH {SILVER_EXACT_CTES} SELECT payment_type, count(*) AS total_trips, "
    "avg(duration_minutes) AS avg_duration FROM silver GROUP BY payment_type ORDER BY payment_type"
)

ZONE_PAIR_DURATIONS_SQL = (
    f"WITH {SILVER_EXACT_CTES} SELECT PULocationID, DOLocationID, count(*) AS n_trips, "
    "avg(duration_minutes) AS avg_duration FROM silver GROUP BY PULocationID, DOLocationID"
)


def _top_zones_sql(zone: str) -> str:
    return (
        f"WITH {TRIPS_WITH_DURATION_CTE} SELECT {zone}, CAST(sum(CAST(round(duration_minutes * 60) AS BIGINT)) "
        "AS DOUBLE) / count(duration_minutes) / 60 AS avg_duration "
        f"FROM trips_d GROUP BY {zone} ORDER BY avg_duration DESC, {zone} ASC LIMIT 20"
    )


TOP_PICKUP_ZONES_BY_DURATION_SQL = _top_zones_sql("PULocationID")
TOP_DROPOFF_ZONES_BY_DURATION_SQL = _top_zones_sql("DOLocationID")

TRIP_TABLE_SHAPE_SQL = (
    f"WITH {TRIPS_WITH_DURATION_CTE} "
    "SELECT 'raw' AS stage, count(*) AS n_rows, 20 AS n_cols FROM trips_d UNION ALL "
    f"SELECT 'complete', count(*), 20 FROM trips_d WHERE {COMPLETE_ROW_SQL} UNION ALL "
    f"SELECT 'valid', count(*), 21 FROM trips_d WHERE {COMPLETE_ROW_SQL} AND {VALID_ROW_SQL}"
)

TRIP_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM taxi_trips"
    for c in TRIP_COLUMNS
)

SILVER_NULL_AUDIT_SQL = f"WITH {SILVER_EXACT_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (
        f"count(*) FILTER (WHERE isnan({c})) AS n_nan"
        if c in _DOUBLE_COLUMNS or c == LABEL
        else "CAST(0 AS BIGINT) AS n_nan"
    )
    + " FROM silver"
    for c in [
        "VendorID",
        "passenger_count",
        "trip_distance",
        "RatecodeID",
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "tip_amount",
        "tolls_amount",
        "congestion_surcharge",
        "Airport_fee",
        LABEL,
        *[
            "dropoff_hour",
            "dropoff_dayofweek",
            "dropoff_month",
            "pickup_hour",
            "pickup_dayofweek",
            "pickup_month",
        ],
    ]
)


def _summary_sql(c: str) -> str:
    if c == "store_and_fwd_flag":
        return (
            f"SELECT '{c}' AS column_name, count({c}) AS n_non_null, CAST(NULL AS DOUBLE) AS mean, "
            "CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_value, "
            f"CAST(NULL AS DOUBLE) AS max_value, min({c}) AS min_text, max({c}) AS max_text FROM taxi_trips"
        )
    x = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS n_non_null, avg({x}) AS mean, "
        f"stddev_samp({x}) AS stddev, min({x}) AS min_value, max({x}) AS max_value, "
        "CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM taxi_trips"
    )


TRIP_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    _summary_sql(c) for c in TRIP_COLUMNS if c not in (PICKUP, DROPOFF)
)

DISTINCT_TRIP_DISTANCES_SQL = (
    "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT "
    "CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END FROM taxi_trips)"
)

TRIP_QUARTILES_EXACT_SQL = (
    f"WITH {VALID_TRIPS_CTE}, {_exact_quartiles_ctes('valid', CAPPED_COLUMNS)} "
    "SELECT column_name, q1, median, q3 FROM quartiles"
)

IQR_FENCES_SQL = (
    f"WITH {VALID_TRIPS_CTE}, {_exact_quartiles_ctes('valid', CAPPED_COLUMNS)} "
    "SELECT f.column_name, f.q1, f.q3, f.lo, f.hi, "
    "count(*) FILTER (WHERE l.x < f.lo) AS n_below, count(*) FILTER (WHERE l.x > f.hi) AS n_above "
    "FROM fences f JOIN long_values l ON l.column_name = f.column_name "
    "GROUP BY f.column_name, f.q1, f.q3, f.lo, f.hi"
)


def _correlation_sql() -> str:
    cols = CORRELATION_COLUMNS
    src = (
        f"WITH {TRIPS_WITH_DURATION_CTE}, rows AS (SELECT "
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
        + " FROM trips_d WHERE "
        + " AND ".join(f"{c} IS NOT NULL AND {_not_nan_sql(c)}" for c in cols)
        + ")"
    )
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                value = "1.0"
            else:
                value = (
                    f"CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 "
                    f"THEN NULL ELSE corr({a}, {b}) END"
                )
            source = "" if a == b else " FROM rows"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr{source}")
    return src + " " + " UNION ALL ".join(parts)


TRIP_CORRELATION_MATRIX_SQL = _correlation_sql()

TRIP_PREVIEW_SQL = (
    "SELECT * FROM taxi_trips ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS)
    + " LIMIT 20"
)

DROP_INCOMPLETE_TRIPS_SQL = f"SELECT * FROM taxi_trips WHERE {COMPLETE_ROW_SQL}"

VALID_TRIPS_SQL = f"WITH {VALID_TRIPS_CTE} SELECT * FROM valid"

TRIP_DURATIONS_SQL = (
    f"SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_SQL} AS duration_minutes, "
    "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 "
    "AS duration_precise FROM taxi_trips"
)

TRIP_CALENDAR_PARTS_SQL = (
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, "
    + ", ".join(
        f"CAST(hour({ts}) AS INTEGER) AS {end}_hour, CAST(dayofweek({ts}) + 1 AS INTEGER) AS {end}_dayofweek, "
        f"CAST(isodow({ts}) AS INTEGER) AS {end}_isodow, CAST(month({ts}) AS INTEGER) AS {end}_month"
        for end, ts in (("pickup", PICKUP), ("dropoff", DROPOFF))
    )
    + " FROM taxi_trips"
)

CYCLICAL_TIME_FEATURES_SQL = (
    "SELECT tpep_pickup_datetime, tpep_dropoff_datetime, "
    + ", ".join(
        f"sin(2 * pi() * hour({ts}) / 24) AS {end}_hour_sin, cos(2 * pi() * hour({ts}) / 24) AS {end}_hour_cos, "
        f"sin(2 * pi() * (isodow({ts}) - 1) / 7) AS {end}_day_sin, "
        f"cos(2 * pi() * (isodow({ts}) - 1) / 7) AS {end}_day_cos, "
        f"sin(2 * pi() * (month({ts}) - 1) / 12) AS {end}_month_sin, "
        f"cos(2 * pi() * (month({ts}) - 1) / 12) AS {end}_month_cos"
        for end, ts in (("pickup", PICKUP), ("dropoff", DROPOFF))
    )
    + " FROM taxi_trips"
)

IQR_FILTER_TRIPS_SQL = (
    f"WITH {VALID_TRIPS_CTE}, {_exact_quartiles_ctes('valid', [LABEL, 'trip_distance'])} "
    "SELECT valid.* FROM valid WHERE "
    + " AND ".join(
        f"{c} BETWEEN (SELECT lo FROM fences WHERE column_name = '{c}') "
        f"AND (SELECT hi FROM fences WHERE column_name = '{c}')"
        for c in (LABEL, "trip_distance")
    )
)


def _report_row(section: str, item: str, metric: str, value: str) -> dict[str, str]:
    """One row of the report, as SQL text of its fields. Metrics named
    ``*_text`` hold text, all others numbers."""
    is_text = metric.endswith("_text")
    return {
        "section": sql_text(section),
        "item": item,
        "metric": sql_text(metric),
        "value": "CAST(NULL AS DOUBLE)" if is_text else f"CAST({value} AS DOUBLE)",
        "text": value if is_text else "CAST(NULL AS STRING)",
    }


def _long(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
    """One row per (item, metric) of a result, in the report's common shape."""
    return struct_rows(df, [_report_row(section, item, m, m) for m in metrics])


def _long_profiles(df: DataFrame, profiles: dict[str, profiling.Profile]) -> DataFrame:
    """The profiles of one table in the same shape, from one scan."""
    rows = [
        _report_row(section, entry[next(iter(entry))], metric, value)
        for section, profile in profiles.items()
        for entry in profile.entries
        for metric, value in list(entry.items())[1:]
    ]
    return struct_rows(profiling.aggregated(df, list(profiles.values())), rows)


def _long_durations(durations: DataFrame, zones: dict[str, str]) -> DataFrame:
    """Mean durations in the same shape. ``zones`` gives the section of each
    zone column; these have no number of trips."""
    section = F.coalesce(*[F.when(F.col("dimension") == c, s) for c, s in zones.items()], F.lit("avg_duration_by_category"))
    item = F.when(F.col("dimension").isin(list(zones)), F.col("value")).otherwise(
        F.concat_ws("=", "dimension", F.coalesce("value", F.lit("NULL")))
    )
    rows = durations.select(section.alias("name"), item.alias("item"), "avg_duration", "n_trips")
    long = struct_rows(rows, [_report_row("", "item", m, m) | {"section": "name"} for m in ("avg_duration", "n_trips")])
    return long.where((F.col("metric") == "avg_duration") | ~F.col("section").isin(list(zones.values())))


def eda_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole exploratory profile of the raw trips as one long table.

    Columns ``section, item, metric, value, text``: table shape per cleaning
    stage, NULLs per column, column summaries, distinct distances, mean
    duration per category value, the top pickup and drop-off zones, the
    correlation matrix, exact quartiles with fences and outlier counts, and the
    NULL/NaN audit of exact silver.

    Shape and NULLs share a scan, and so do all mean durations; summaries read
    each column once. The quartiles are fitted once, for the fences and for silver.
    """
    trips = inputs.trips(spark, source_dir)
    with_dur = inputs.trips_with_duration(spark, source_dir)
    cleaned = build_silver(trips, exact=True)
    zones = {"PULocationID": "top_pickup_zones", "DOLocationID": "top_dropoff_zones"}
    durations = analytics.durations_by_category_and_top_zones(with_dur, CATEGORY_COLUMNS, list(zones))
    parts = [
        _long_profiles(
            with_dur,
            {
                "shape": profiling.shape_profile(trips),
                "null_counts": profiling.null_profile(trips),
            },
        ),
        _long(
            profiling.column_summary(trips),
            "column_summary",
            "column_name",
            ["n_non_null", "mean", "stddev", "min_value", "max_value", "min_text", "max_text"],
        ),
        _long(profiling.distinct_count(trips, "trip_distance"), "distinct_values", "'trip_distance'", ["n_distinct"]),
        _long_durations(durations, zones),
        _long(profiling.correlation_matrix(with_dur, CORRELATION_COLUMNS), "correlation", "concat_ws('|', col_a, col_b)", ["corr"]),
        _long(
            fence_report(cleaning.valid_trips(trips), cleaned.fences.collect()),
            "quartiles_and_fences",
            "column_name",
            ["q1", "median", "q3", "lo", "hi", "n_below", "n_above"],
        ),
        _long(profiling.null_nan_audit(cleaned.silver), "silver_audit", "column_name", ["n_null", "n_nan"]),
    ]
    return reduce(DataFrame.unionByName, parts)
