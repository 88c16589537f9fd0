import datetime as dt
import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tripflow.operators import forest
from tripflow.operators.features import assign_split, feature_array
from tripflow.plans import lakehouse, serving
from tripflow.plans.layout import Lake
from tripflow.schema import ETA_REQUEST_SCHEMA, LABEL, SILVER_COLUMNS, TRAINING_FEATURES

from .compare import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 39.0)], "y double, p double")
    r = forest.regression_metrics(df, "y", "p").first()
    assert r.n_rows == 4
    assert r.rmse == pytest.approx(2.121320, abs=1e-6)
    assert r.r2 == pytest.approx(0.964, abs=1e-9)


def test_r2_is_null_for_constant_labels_or_no_rows(spark):
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    assert forest.regression_metrics(const, "y", "p").first().r2 is None
    empty = spark.createDataFrame([], "y double, p double")
    r = forest.regression_metrics(empty, "y", "p").first()
    assert r.r2 is None and r.rmse is None and r.n_rows == 0


def test_label_is_refused_as_feature():
    with pytest.raises(ValueError):
        forest.duration_forest([*TRAINING_FEATURES, LABEL])
    with pytest.raises(ValueError):
        feature_array(None, [LABEL])


def test_split_is_a_partition_with_the_promised_share(spark, source):
    split = lakehouse.split_train_test(spark, source)
    silver = spark.read.parquet(Lake.for_source(spark, source).silver)
    n = silver.count()
    assert split.drop("split").exceptAll(silver).count() == 0
    assert silver.exceptAll(split.drop("split")).count() == 0
    share = split.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 0.01 + 3 / math.sqrt(n)


def test_split_places_copies_independently(spark):
    df = spark.createDataFrame([(1,)] * 2000, "x int")
    counts = {r.split: r["count"] for r in assign_split(df).groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"}


def test_gold_model_laws(spark, source):
    lake = Lake.for_source(spark, source)
    metrics = lakehouse.gold_train(spark, source).first()
    train = spark.read.parquet(lake.train)
    test = spark.read.parquet(lake.test)
    assert metrics.n_train + metrics.n_test == spark.read.parquet(lake.silver).count()
    assert metrics.rmse >= 0 and metrics.r2 <= 1
    mean = train.agg(F.avg(LABEL)).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col(LABEL) - F.lit(mean)) ** 2))).first()[0]
    assert metrics.rmse < baseline

    model = forest.load(lake.model("gold"))
    rf = forest.forest_of(model)
    assert rf.getNumTrees == 10
    assert all(t.depth <= 6 for t in rf.trees)
    assert LABEL not in forest.feature_names(model)
    assert forest.feature_names(model) == TRAINING_FEATURES


def test_importances_sum_to_one(spark, source):
    rows = lakehouse.fit_duration_forest(spark, source).collect()
    assert [r.feature for r in rows] == TRAINING_FEATURES
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)


def test_importance_is_the_share_of_the_total_impurity_reduction(spark, scratch_dir):
    rows = [(a, b, 0, 10.0 * a + 2.0 * b) for a in (0, 1) for b in (0, 1)]
    settings = {"numTrees": 2, "bootstrap": False, "featureSubsetStrategy": "all"}
    frame = spark.createDataFrame(rows, f"a int, b int, c int, {LABEL} double")
    model = forest.duration_forest(["a", "b", "c"], settings=settings).fit(frame)
    found = forest.feature_importances(model, forest.save(model, f"{scratch_dir}/model")).collect()
    # Each tree splits 4 rows by a, which takes 25 off their variance, and then
    # both halves by b, which takes 1 off that of 2 rows each.
    assert dict(found) == pytest.approx({"a": 100 / 104, "b": 4 / 104, "c": 0.0})


def test_predictions_within_label_range_and_round_trip(spark, source):
    lake = Lake.for_source(spark, source)
    pred = lakehouse.predict_trip_durations(spark, source)
    assert pred.columns == [*SILVER_COLUMNS, "estimated_duration"]
    lo, hi = spark.read.parquet(lake.train).agg(F.min(LABEL), F.max(LABEL)).first()
    bad = pred.where(~F.col("estimated_duration").between(lo, hi) | F.isnan("estimated_duration"))
    assert bad.count() == 0
    rt = lakehouse.model_round_trip(spark, source).first()
    assert rt.n_scored == rt.n_identical == spark.read.parquet(lake.test).count()


def test_serving_model_carries_version_and_refuses_other_feature_sets(spark, source):
    metrics = serving.train_serving_model(spark, source).first()
    model = serving.serving_model(spark, source)
    assert forest.model_version(model) == metrics.model_version
    assert len(forest.feature_names(model)) == 22
    narrow = spark.createDataFrame([(1, 2.0)], "VendorID int, trip_distance double")
    with pytest.raises(ValueError):
        forest.score(model, narrow)


def test_scores_are_finite_in_range_and_order_independent(spark, source):
    lake = Lake.for_source(spark, source)
    scores = serving.score_trip_requests(spark, source)
    rows = {r.request_id: r.estimated_duration for r in scores.collect()}
    assert all(math.isfinite(v) for v in rows.values())
    model = serving.serving_model(spark, source)
    again = serving.score_accepted(
        model,
        spark.read.parquet(lake.staging("trip_requests_parsed")).where("accepted").repartition(5).orderBy(F.rand(3)),
    )
    assert {r.request_id: r.estimated_duration for r in again.collect()} == rows
    parsed = serving.parse_trip_requests(spark, source)
    assert set(rows) == {r.request_id for r in parsed.collect()}


def test_eta_scoring_and_prediction_log_are_idempotent(spark, source):
    first = serving.log_predictions(spark, source)
    n = first.count()
    assert n == serving.score_eta_requests(spark, source).count()
    assert serving.log_predictions(spark, source).count() == n
    lake = Lake.for_source(spark, source)
    log = spark.read.parquet(lake.log("eta_predictions"))
    assert log.groupBy("request_id", "model_version").count().where("count > 1").count() == 0


def test_pretrip_requests_are_scored_without_range_checks(spark, source):
    model = serving.pretrip_model(spark, source)
    at = dt.datetime(2025, 3, 1, 12, 0)
    # Requests made up for the test: odd but present fields are scored as
    # given, NaN too; a missing field skips the request; a repeated id counts once.
    rows = [
        (1, at, 2.5, 24, 3, 1, 186, 48),
        (2, at, -1.0, -1, 7, 0, 186, 48),
        (3, at, 999.0, 8, 0, 2, 100, 200),
        (3, at, 999.0, 8, 0, 2, 100, 200),
        (4, at, None, 8, 0, 2, 100, 200),
        (5, at, 1.0, 8, 0, 2, None, 200),
        (6, at, math.nan, 8, 0, 2, 100, 200),
    ]
    requests = spark.createDataFrame(rows, ETA_REQUEST_SCHEMA)
    scored = {r.request_id: r for r in serving.score_eta(model, requests).collect()}
    assert set(scored) == {1, 2, 3, 6}
    assert all(math.isfinite(r.estimated_duration) for r in scored.values())
    assert {r.model_version for r in scored.values()} == {forest.model_version(model)}


def test_no_task_trains_on_more_rows_than_it_can_hold(spark, monkeypatch):
    monkeypatch.setattr(forest, "PART_ROWS", 100)
    given, train = [], forest.RandomForestRegressor.fit
    monkeypatch.setattr(forest.RandomForestRegressor, "fit", lambda self, rows: given.append(rows) or train(self, rows))
    trips = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") % 7).alias(LABEL)).coalesce(1)
    forest.fit(forest.duration_forest(["a"]), trips)
    sizes = [r[1] for r in given[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 160


def test_every_core_trains_on_equally_many_parts(spark, monkeypatch):
    monkeypatch.setattr(forest, "PART_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    assert forest.in_even_parts(spark.range(100 * cores + 1)).rdd.getNumPartitions() == 2 * cores


def test_a_forest_contains_the_smaller_ones(spark, scratch_dir):
    rows = spark.range(3000).select(F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    rows = rows.withColumn(LABEL, F.col("a") * 9 + F.sin(F.col("b") * 20)).persist()
    settings = {"numTrees": 4, "maxDepth": 5}
    model = forest.fit(forest.duration_forest(["a", "b", "c"], settings=settings), rows)
    shallow = forest.fit(forest.duration_forest(["a", "b", "c"], settings=settings | {"maxDepth": 2}), rows)
    both = forest.score(shallow, forest.score(model, rows).withColumnRenamed(forest.PREDICTION, "deep"))
    found = forest.score_sizes(model, forest.save(model, f"{scratch_dir}/model"), both, [(4, 5), (4, 2), (1, 5)]).collect()
    one = forest.forest_of(model).trees[0]
    for r in found:
        assert r.estimates[:2] == pytest.approx([r.deep, r[forest.PREDICTION]])
    assert found[0].estimates[2] == pytest.approx(one.predict(Vectors.dense(found[0].a, found[0].b, found[0].c)))
