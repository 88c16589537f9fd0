import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripflow.functions.time import calendar_parts, cyclical_parts, duration_minutes, duration_precise
from tripflow.operators.cleaning import cap_to_fences, drop_incomplete, filter_to_fences, valid_trips

from .trips import trip, trips_frame

T = dt.datetime


def test_valid_trips_strict_bounds_and_missing_values(spark):
    rows = [
        trip(),  # kept
        trip(trip_distance=199.99),  # kept
        trip(fare_amount=-5.0, tip_amount=-1.0),  # amounts are not validated: kept
        trip(),  # exact duplicate: both kept
        trip(trip_distance=0.0),
        trip(trip_distance=200.0),
        trip(tpep_dropoff_datetime=T(2025, 1, 6, 8, 0, 0)),  # zero duration
        trip(tpep_dropoff_datetime=T(2025, 1, 6, 7, 59, 0)),  # negative duration
        trip(passenger_count=0),
        trip(store_and_fwd_flag=None),  # NULL in a column silver drops
        trip(tip_amount=float("nan")),
        trip(trip_distance=float("nan")),  # NaN > 0 is true; completeness runs first
    ]
    out = valid_trips(trips_frame(spark, rows))
    assert out.count() == 4
    assert "duration_minutes" in out.columns
    assert {r.duration_minutes for r in out.collect()} == {10.0}


def test_drop_incomplete_keeps_odd_strings(spark):
    rows = [trip(store_and_fwd_flag=""), trip(store_and_fwd_flag=" y"), trip(cbd_congestion_fee=None)]
    assert drop_incomplete(trips_frame(spark, rows)).count() == 2


@pytest.mark.parametrize(
    "pickup,dropoff,whole,precise,days,iso",
    [
        (T(2025, 1, 5, 23, 50), T(2025, 1, 6, 0, 10), 20.0, 20.0, (1, 2), (7, 1)),
        (T(2024, 12, 31, 23, 59), T(2025, 1, 1, 0, 1, 30), 2.5, 2.5, (3, 4), (2, 3)),
        (T(2025, 1, 1, 0, 0, 0, 900000), T(2025, 1, 1, 0, 0, 1, 100000), 1 / 60, 0.2 / 60, (4, 4), (3, 3)),
        (T(2025, 3, 9, 1, 50), T(2025, 3, 9, 3, 10), 80.0, 80.0, (1, 1), (7, 7)),
    ],
)
def test_durations_and_calendar_parts(spark, pickup, dropoff, whole, precise, days, iso):
    df = trips_frame(spark, [trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff)])
    parts = {**calendar_parts("pickup", "tpep_pickup_datetime", iso=True),
             **calendar_parts("dropoff", "tpep_dropoff_datetime", iso=True)}
    r = df.select(
        duration_minutes().alias("whole"),
        duration_precise().alias("precise"),
        *[c.alias(n) for n, c in parts.items()],
    ).first()
    assert r.whole == pytest.approx(whole, abs=1e-12)
    assert r.precise == pytest.approx(precise, abs=1e-12)
    assert (r.pickup_dayofweek, r.dropoff_dayofweek) == days
    assert (r.pickup_isodow, r.dropoff_isodow) == iso


def test_durations_ignore_session_time_zone(spark):
    df = trips_frame(spark, [trip(tpep_pickup_datetime=T(2025, 3, 9, 1, 50), tpep_dropoff_datetime=T(2025, 3, 9, 3, 10))])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(duration_minutes().alias("d"), duration_precise().alias("p")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.d, r.p) == (80.0, 80.0)


def test_cyclical_encoding_of_monday_morning(spark):
    df = spark.createDataFrame([(T(2025, 4, 7, 6, 0),)], "ts timestamp_ntz")
    r = df.select(*[c.alias(n) for n, c in cyclical_parts("p", "ts").items()]).first()
    expected = {"p_hour_sin": 1, "p_hour_cos": 0, "p_day_sin": 0, "p_day_cos": 1, "p_month_sin": 1, "p_month_cos": 0}
    for name, value in expected.items():
        assert math.isclose(r[name], value, abs_tol=1e-12), name


@pytest.mark.parametrize(
    "values,capped,kept",
    [
        ([1, 2, 3, 4, 5, 6, 7, 100], [1, 2, 3, 4, 5, 6, 7, 12], 7),
        ([-100, 2, 3, 4, 5, 6, 7, 12], [-4, 2, 3, 4, 5, 6, 7, 12], 7),
    ],
)
def test_cap_and_filter_to_fences(spark, values, capped, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    fences = {"x": (-4.0, 12.0)}
    assert sorted(r.x for r in cap_to_fences(df, fences).collect()) == sorted(map(float, capped))
    assert filter_to_fences(df, fences).count() == kept


def test_capping_keeps_null(spark):
    df = spark.createDataFrame([(None,), (50.0,)], "x double")
    assert [r.x for r in cap_to_fences(df, {"x": (0.0, 10.0)}).orderBy(F.col("x").asc_nulls_first()).collect()] == [None, 10.0]
