"""Plan-shape checks: filters reach the scan, no Python UDFs, few scans."""

from tripflow.plans import exploration, inputs, medallion, serving
from tripflow.operators.cleaning import valid_trips

from .compare import data_dir


def executed_plan(df) -> str:
    # Spark shortens long filter lists unless told otherwise.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10000)
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filters_are_pushed_to_the_scan(spark):
    plan = executed_plan(valid_trips(inputs.trips(spark, data_dir("sf0.001"))))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "trip_distance" in pushed and "passenger_count" in pushed


def test_projection_reads_only_needed_columns(spark):
    df = exploration.top_pickup_zones_by_duration(spark, data_dir("sf0.001"))
    plan = executed_plan(df)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "PULocationID" in schema and "fare_amount" not in schema


def test_no_python_udfs_in_hot_paths(spark):
    source = data_dir("sf0.001")
    frames = [
        exploration.avg_duration_by_category(spark, source),
        exploration.trip_correlation_matrix(spark, source),
        exploration.silver_exact_rows(spark, source),
        serving.parse_trip_requests(spark, source),
        serving.request_serving_features(spark, source),
    ]
    for df in frames:
        plan = executed_plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_silver_plan_scans_raw_once_without_shuffle(spark):
    result = medallion.build_silver(inputs.trips(spark, data_dir("sf0.001")), exact=False)
    plan = executed_plan(result.silver)
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan
