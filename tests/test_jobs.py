"""Laws of the jobs whose exact output is not fixed by a reference SQL text."""

import math

import pytest
from pyspark.sql import functions as F

from tripflow.operators import forest
from tripflow.operators.cleaning import to_silver_shape, valid_trips
from tripflow.operators.quantiles import exact_quartiles, with_fences
from tripflow.plans import exploration, inputs, lakehouse, serving
from tripflow.plans.layout import Lake
from tripflow.schema import CAPPED_COLUMNS, LABEL, SILVER_COLUMNS, TRAINING_FEATURES

from .compare import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_medallion_refresh_counts_and_reruns_identically(spark, source):
    lake = Lake.for_source(spark, source)
    counts = {r.layer: r.n_rows for r in lakehouse.medallion_refresh(spark, source).collect()}
    assert counts["bronze"] == inputs.trips(spark, source).count()
    assert counts["silver"] == valid_trips(inputs.trips(spark, source)).count()
    assert counts["train"] + counts["test"] == counts["silver"]
    first = spark.read.parquet(lake.silver).collect()
    assert spark.table(lakehouse.SILVER_TABLE).count() == counts["silver"]
    lakehouse.medallion_refresh(spark, source).collect()
    again = spark.read.parquet(lake.silver).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_train_fences_come_from_train_rows_only(spark, source):
    lake = Lake.for_source(spark, source)
    out = lakehouse.cap_with_train_fences(spark, source)
    fences = {r.column_name: r for r in spark.read.parquet(lake.model("train_fences")).collect()}
    assert set(fences) == set(CAPPED_COLUMNS)
    for c, f in fences.items():
        lo, hi = out.agg(F.min(c), F.max(c)).first()
        assert lo >= f.lo and hi <= f.hi
    shaped = to_silver_shape(valid_trips(inputs.trips(spark, source)))
    uncapped = [c for c in SILVER_COLUMNS if c not in CAPPED_COLUMNS]
    assert out.select(uncapped).exceptAll(shaped.select(uncapped)).count() == 0
    assert shaped.select(uncapped).exceptAll(out.select(uncapped)).count() == 0
    # Refit on the written train side alone: the stored fences must agree.
    train = spark.read.parquet(lake.staging("valid_split")).where(F.col("split") == "train")
    refit = {r.column_name: r for r in with_fences(exact_quartiles(train, CAPPED_COLUMNS)).collect()}
    assert all(refit[c].lo == fences[c].lo and refit[c].hi == fences[c].hi for c in CAPPED_COLUMNS)


def test_standardized_columns_have_zero_mean_unit_deviation(spark, source):
    z = lakehouse.standardize_features(spark, source)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in TRAINING_FEATURES],
                  *[F.stddev_samp(c).alias(f"s_{c}") for c in TRAINING_FEATURES]).first()
    for c in TRAINING_FEATURES:
        if stats[f"s_{c}"] == 0:
            continue
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert math.isclose(stats[f"s_{c}"], 1.0, rel_tol=1e-9)


def test_sketch_quartiles_within_rank_bound_on_trips(spark):
    source = data_dir("sf0.01")
    valid = valid_trips(inputs.trips(spark, source))
    approx = {r.column_name: r for r in exploration.trip_quartiles_approx(spark, source).collect()}
    for c in CAPPED_COLUMNS:
        values = sorted(r[0] for r in valid.select(c).collect())
        n = len(values)
        for q, field in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = approx[c][field]
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (c, field)


def test_accuracy_report_matches_scores(spark, source):
    scores = serving.score_trip_requests(spark, source).collect()
    report = serving.serving_accuracy_report(spark, source).collect()
    assert len(report) == 1
    r = report[0]
    errs = [s.estimated_duration - s.observed_duration for s in scores]
    assert r.n == len(scores)
    assert math.isclose(r.bias, sum(errs) / len(errs), rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(r.mae, sum(abs(e) for e in errs) / len(errs), rel_tol=1e-9)
    assert math.isclose(r.rmse, math.sqrt(sum(e * e for e in errs) / len(errs)), rel_tol=1e-9)


def test_pretrip_model_uses_only_pretrip_fields(spark, source):
    metrics = serving.train_pretrip_model(spark, source).first()
    model = serving.pretrip_model(spark, source)
    names = forest.feature_names(model)
    assert not any(n.startswith("dropoff") or n in ("tip_amount", "tolls_amount", LABEL) for n in names)
    assert forest.model_version(model) == metrics.model_version
    lake = Lake.for_source(spark, source)
    train = spark.read.parquet(lake.train)
    test = spark.read.parquet(lake.test)
    mean = train.agg(F.avg(LABEL)).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col(LABEL) - F.lit(mean)) ** 2))).first()[0]
    assert metrics.rmse < baseline


def test_sketch_silver_matches_exact_silver_outside_the_capped_columns(spark, source):
    approx = lakehouse.silver_clean(spark, source).collect()
    exact = lakehouse.silver_clean_exact(spark, source).collect()
    keep = [c for c in SILVER_COLUMNS if c not in CAPPED_COLUMNS]
    assert sorted(tuple(r[c] for c in keep) for r in approx) == sorted(tuple(r[c] for c in keep) for r in exact)
    valid = valid_trips(inputs.trips(spark, source))
    n = len(exact)
    for c in CAPPED_COLUMNS:
        values = sorted(r[0] for r in valid.select(c).collect())
        top = max(r[c] for r in approx)
        # The upper fence is q3 + 1.5·IQR of sketch quartiles, so it is at
        # least the value ranked 0.01·N below the exact third quartile.
        assert top >= values[max(0, math.ceil(0.75 * n) - 1 - math.ceil(0.01 * n))] - 1e-9 or top == values[-1]


def test_exploration_report_sections(spark, source):
    report = exploration.eda_report(spark, source)
    rows = report.collect()
    sections = {r.section for r in rows}
    assert sections == {
        "shape",
        "null_counts",
        "column_summary",
        "distinct_values",
        "avg_duration_by_category",
        "top_pickup_zones",
        "top_dropoff_zones",
        "correlation",
        "quartiles_and_fences",
        "silver_audit",
    }
    shape = {(r.item, r.metric): r.value for r in rows if r.section == "shape"}
    for r in exploration.trip_table_shape(spark, source).collect():
        assert shape[(r.stage, "n_rows")] == r.n_rows
    assert sum(1 for r in rows if r.section == "correlation") == 169
    assert all(r.value == 0 for r in rows if r.section == "silver_audit")
    fences = {(r.item, r.metric): r.value for r in rows if r.section == "quartiles_and_fences"}
    for r in exploration.iqr_fences(spark, source).collect():
        assert fences[(r.column_name, "hi")] == r.hi and fences[(r.column_name, "n_above")] == r.n_above


def test_exploration_report_agrees_with_the_single_jobs(spark, source):
    report = exploration.eda_report(spark, source)
    got = {(r.section, r.item, r.metric): r.value for r in report.collect() if r.text is None}
    want = {}
    for r in exploration.avg_duration_by_category(spark, source).collect():
        item = f"{r.dimension}={'NULL' if r.value is None else r.value}"
        want["avg_duration_by_category", item, "avg_duration"] = r.avg_duration
        want["avg_duration_by_category", item, "n_trips"] = r.n_trips
    for section, job in (
        ("top_pickup_zones", exploration.top_pickup_zones_by_duration),
        ("top_dropoff_zones", exploration.top_dropoff_zones_by_duration),
    ):
        want |= {(section, str(zone), "avg_duration"): mean for zone, mean in job(spark, source).collect()}
    for r in exploration.trip_null_counts(spark, source).collect():
        want["null_counts", r.column_name, "n_null"] = r.n_null
    sections = {section for section, _, _ in want}
    assert {k: v for k, v in got.items() if k[0] in sections} == pytest.approx(want)


def test_streams_read_tables_stored_as_folders(spark, source, scratch_dir):
    from tripflow.plans import serving, streams

    for table in ("taxi_trips", "trip_requests", "eta_requests"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    for stream, batch in (
        (streams.score_trip_request_stream, serving.score_trip_requests),
        (streams.score_eta_request_stream, serving.score_eta_requests),
    ):
        got = {tuple(r) for r in stream(spark, scratch_dir).collect()}
        assert got and got == {tuple(r) for r in batch(spark, scratch_dir).collect()}


def test_a_result_stays_readable_after_a_later_job(spark, source):
    from tripflow.plans import lakehouse

    first = lakehouse.silver_clean(spark, source)
    rows = first.count()
    lakehouse.silver_clean_exact(spark, source)
    assert first.count() == rows == spark.table("silver_taxis").count()
