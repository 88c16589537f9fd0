"""Property tests: profile operators agree with brute-force Python and NumPy
on random small frames holding NULLs, NaNs, signed zeros and constants."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripflow.operators import analytics, profiling

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -0.0, 1.5, 2.0]),
    st.floats(-100, 100, allow_nan=False),
)
rows = st.lists(
    st.tuples(values, st.floats(-50, 50, allow_nan=False), st.one_of(st.none(), st.sampled_from(["N", "n", " Y", ""]))),
    min_size=0,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data):
    with_const = [(a, b, c, 3.0) for a, b, c in data]
    return spark.createDataFrame(with_const, "a double, b double, c string, k double")


@SETTINGS
@given(rows)
def test_distinct_count_matches_python(spark, data):
    df = _frame(spark, data)
    got = profiling.distinct_count(df, "a").first().n_distinct
    keys = set()
    for a, _, _ in data:
        keys.add("null" if a is None else "nan" if math.isnan(a) else a + 0.0)
    assert got == len(keys)


@SETTINGS
@given(rows)
def test_correlation_matrix_matches_numpy(spark, data):
    df = _frame(spark, data)
    cols = ["a", "b", "k"]
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, cols).collect()}
    kept = np.array(
        [(a, b, 3.0) for a, b, _ in data if a is not None and not math.isnan(a)], dtype=float
    ).reshape(-1, 3)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            value = got[(x, y)]
            if i == j:
                assert value == 1.0
                continue
            xs, ys = kept[:, i], kept[:, j]
            if len(kept) < 2 or np.ptp(xs) == 0 or np.ptp(ys) == 0:
                assert value is None
            else:
                # Scale first so that NumPy, too, is safe from underflow.
                expected = np.corrcoef(xs / np.max(np.abs(xs)), ys / np.max(np.abs(ys)))[0, 1]
                assert math.isclose(value, float(expected), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows)
def test_category_averages_match_python(spark, data):
    df = _frame(spark, data).withColumnRenamed("b", "duration_minutes")
    out = analytics.avg_duration_by_category(df, ["c"]).collect()
    groups: dict = {}
    for _, b, c in data:
        groups.setdefault(c, []).append(b)
    assert len(out) == len(groups)
    for r in out:
        assert r.dimension == "c"
        expected = groups[r.value]
        assert r.n_trips == len(expected)
        assert math.isclose(r.avg_duration, sum(expected) / len(expected), rel_tol=1e-9, abs_tol=1e-9)
