"""Property test: duration, calendar and cyclical expressions agree with
Python's datetime arithmetic on random zone-less timestamps."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripflow.functions.time import calendar_parts, cyclical_parts, duration_minutes, duration_precise

stamps = st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2031, 12, 31, 23, 59, 59))


def whole_seconds(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() // 1)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=60))
def test_time_expressions_agree_with_python(spark, pairs):
    df = spark.createDataFrame(pairs, "p timestamp_ntz, d timestamp_ntz")
    parts = {**calendar_parts("p", "p", iso=True), **cyclical_parts("p", "p")}
    rows = df.select(
        "p",
        "d",
        duration_minutes("p", "d").alias("whole"),
        duration_precise("p", "d").alias("precise"),
        *[c.alias(n) for n, c in parts.items()],
    ).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        p, d = r.p, r.d
        assert r.whole == (whole_seconds(d) - whole_seconds(p)) / 60
        micros = (d - p) // dt.timedelta(microseconds=1)
        assert math.isclose(r.precise, micros / 60_000_000, rel_tol=1e-15, abs_tol=1e-12)
        assert r.p_hour == p.hour and r.p_month == p.month
        assert r.p_isodow == p.isoweekday()
        assert r.p_dayofweek == p.isoweekday() % 7 + 1
        h, w, m = p.hour, p.isoweekday() - 1, p.month - 1
        assert math.isclose(r.p_hour_sin, math.sin(2 * math.pi * h / 24), abs_tol=1e-9)
        assert math.isclose(r.p_hour_cos, math.cos(2 * math.pi * h / 24), abs_tol=1e-9)
        assert math.isclose(r.p_day_sin, math.sin(2 * math.pi * w / 7), abs_tol=1e-9)
        assert math.isclose(r.p_day_cos, math.cos(2 * math.pi * w / 7), abs_tol=1e-9)
        assert math.isclose(r.p_month_sin, math.sin(2 * math.pi * m / 12), abs_tol=1e-9)
        assert math.isclose(r.p_month_cos, math.cos(2 * math.pi * m / 12), abs_tol=1e-9)
