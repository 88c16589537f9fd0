"""The medallion layers: bronze copy, silver cleaning, train/test split, gold model.

Each stage reads the layer written before it, so a stage's lineage starts at
a Parquet scan.  Every write replaces its layer in full; running a stage again
rebuilds it rather than merging into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest
from ..operators.cleaning import Fences, cap_to_fences, to_silver_shape, valid_trips
from ..operators.features import assign_split
from ..operators.quantiles import collect_fences, fit_fences
from ..schema import CAPPED_COLUMNS, LABEL, SILVER_COLUMNS, TRAINING_FEATURES
from ..sources.sinks import JdbcTarget, complete_run, overwrite_parquet, publish_table, register_table
from ..sources.tables import read_trips


def bronze_ingest(spark: SparkSession, raw_path: str, bronze_path: str) -> DataFrame:
    """Copies raw trips unchanged into the bronze layer, replacing any previous copy.

    The raw files are read with the declared trip schema; nothing is filtered,
    trimmed or de-duplicated.
    """
    complete_run(spark, overwrite_parquet(read_trips(spark, raw_path), bronze_path))
    return read_trips(spark, bronze_path)


@dataclass(frozen=True)
class SilverResult:
    silver: DataFrame
    fences: DataFrame
    fence_values: Fences


def build_silver(
    trips: DataFrame, *, exact: bool, rel_error: float = 0.01, skip_zero_iqr: bool = False
) -> SilverResult:
    """Silver rows of ``trips``: valid trips in the 18-column shape, capped.

    The fences are fitted once on the valid, uncapped rows (one aggregate job
    for all six columns); the capping itself is a projection with literal
    fences, so the silver plan has no shuffle and no join.

    When Q1 = Q3 both fences coincide and capping makes the column constant
    (mostly-zero columns such as tolls).  That is the default;
    ``skip_zero_iqr=True`` leaves such columns uncapped instead.
    """
    shaped = to_silver_shape(valid_trips(trips))
    fences = fit_fences(shaped, CAPPED_COLUMNS, exact=exact, rel_error=rel_error)
    values = collect_fences(fences)
    if skip_zero_iqr:
        values = {c: (lo, hi) for c, (lo, hi) in values.items() if lo != hi}
    silver = cap_to_fences(shaped, values).select(*SILVER_COLUMNS)
    return SilverResult(silver, fences, values)


def silver_clean(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    exact: bool = False,
    rel_error: float = 0.01,
    table: str | None = "silver_taxis",
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Cleans bronze into silver, writes the silver folder and publishes the table.

    Bronze is scanned twice: once for the fences and once for the write.  The
    table is published from the written folder: over JDBC when a target is
    given, else as a catalog table over the silver folder itself (no copy).
    """
    result = build_silver(read_trips(spark, bronze_path), exact=exact, rel_error=rel_error)
    complete_run(spark, overwrite_parquet(result.silver, silver_path))
    written = spark.read.parquet(silver_path)
    if table and jdbc is not None:
        publish_table(written, table, jdbc=jdbc)
    elif table:
        register_table(spark, table, silver_path)
    return written


def split_train_test(
    silver: DataFrame, split_path: str, *, train_fraction: float = 0.7, seed: int = 42
) -> DataFrame:
    """Writes train and test as ``split=train`` / ``split=test`` in one pass.

    Returns the written rows with their ``split`` column.  Each side is its own
    Parquet folder (``<split_path>/split=train`` and ``.../split=test``).
    """
    spark = silver.sparkSession
    overwrite_parquet(assign_split(silver, train_fraction, seed), split_path, partition_by=["split"])
    return spark.read.parquet(complete_run(spark, split_path))


@dataclass(frozen=True)
class TrainResult:
    model: PipelineModel
    metrics: DataFrame
    scored_test: DataFrame
    #: Where the model is saved, if it is.
    path: str | None


def train_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    *,
    label: str = LABEL,
    seed: int = 42,
    prep_statement: str | None = None,
    model_version: str | None = None,
    model_path: str | None = None,
) -> TrainResult:
    """Fits the forest on ``train``, saves it and evaluates it on ``test``.

    Metrics come from one aggregate over the scored test rows; the training
    row count is a separate count of the train side.
    """
    pipeline = forest.duration_forest(
        features, label, seed=seed, prep_statement=prep_statement, model_version=model_version
    )
    model = forest.fit(pipeline, train)
    if model_path:
        complete_run(train.sparkSession, forest.save(model, model_path))
    scored = forest.score(model, test)
    n_train = train.count()
    metrics = forest.regression_metrics(scored, label).select(
        "rmse",
        "r2",
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_test"),
    )
    return TrainResult(model, metrics, scored, model_path)


def gold_train(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    *,
    features: list[str] = TRAINING_FEATURES,
    seed: int = 42,
) -> TrainResult:
    """Trains the gold duration model from the written train and test layers."""
    train = spark.read.parquet(train_path)
    test = spark.read.parquet(test_path)
    return train_and_evaluate(train, test, features, seed=seed, model_path=model_path)
