import math

from pyspark.sql import functions as F

from tripflow.operators import analytics, profiling

from .trips import trip, trips_frame


def test_distinct_count_treats_null_nan_and_signed_zero_as_values(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,)], "x double")
    assert profiling.distinct_count(df, "x").first().n_distinct == 3
    odd = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "x double")
    assert profiling.distinct_count(odd, "x").first().n_distinct == 2


def test_null_counts_ignore_nan_and_empty_text(spark):
    rows = [trip(tip_amount=float("nan"), store_and_fwd_flag=""), trip(passenger_count=None)]
    counts = {r.column_name: r.n_null for r in profiling.null_counts(trips_frame(spark, rows)).collect()}
    assert counts["tip_amount"] == 0 and counts["store_and_fwd_flag"] == 0
    assert counts["passenger_count"] == 1
    assert len(counts) == 20


def test_column_summary_nan_and_text(spark):
    rows = [trip(tip_amount=float("nan"), store_and_fwd_flag=" Y"), trip(tip_amount=1.0, store_and_fwd_flag="n")]
    s = {r.column_name: r for r in profiling.column_summary(trips_frame(spark, rows)).collect()}
    assert len(s) == 18
    assert math.isnan(s["tip_amount"].mean) and math.isnan(s["tip_amount"].max_value)
    assert s["tip_amount"].min_value == 1.0
    assert (s["store_and_fwd_flag"].min_text, s["store_and_fwd_flag"].max_text) == (" Y", "n")
    assert s["store_and_fwd_flag"].mean is None


def test_correlation_matrix_constant_column_and_symmetry(spark):
    rows = [(float(i), 2.0 * i + (i % 3), 5.0, None if i == 4 else float(-i)) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(m) == 16
    assert all(m[(x, x)] == 1.0 for x in "abcd")
    assert m[("a", "c")] is None and m[("c", "b")] is None
    assert m[("a", "d")] == m[("d", "a")]
    assert math.isclose(m[("a", "d")], -1.0, abs_tol=1e-12)
    assert m[("a", "b")] == m[("b", "a")]


def test_correlation_matrix_with_fewer_than_two_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    m = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "b")] is None and m[("a", "a")] == 1.0


def test_category_averages_keep_null_groups_apart(spark):
    rows = [
        trip(RatecodeID=None, store_and_fwd_flag=None),
        trip(RatecodeID=1, store_and_fwd_flag="N"),
        trip(RatecodeID=1, store_and_fwd_flag="n"),
    ]
    df = trips_frame(spark, rows).withColumn("duration_minutes", F.col("trip_distance"))
    out = analytics.avg_duration_by_category(df, ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"])
    got = {(r.dimension, r.value): r.n_trips for r in out.collect()}
    assert got[("RatecodeID", None)] == 1 and got[("RatecodeID", "1")] == 2
    assert got[("store_and_fwd_flag", "N")] == 1 and got[("store_and_fwd_flag", "n")] == 1
    for dim in ("VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"):
        assert sum(n for (d, _), n in got.items() if d == dim) == 3


def test_top_zones_ties_go_to_smaller_zone(spark):
    df = spark.createDataFrame([(z, 10.0) for z in range(30, 0, -1)], "PULocationID int, duration_minutes double")
    top = [r.PULocationID for r in analytics.top_zones_by_duration(df, "PULocationID", 20).collect()]
    assert top == list(range(1, 21))


def test_column_summary_of_a_single_row(spark):
    s = {r.column_name: r for r in profiling.column_summary(trips_frame(spark, [trip()])).collect()}
    assert s["fare_amount"].n_non_null == 1
    assert s["fare_amount"].stddev is None
    assert s["fare_amount"].mean == s["fare_amount"].min_value == s["fare_amount"].max_value == 12.0
