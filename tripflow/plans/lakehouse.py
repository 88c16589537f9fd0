"""Jobs that build and use the layers of one source folder of raw tables.

Each job takes a Spark session and the folder of raw tables; layers, models
and tables are written under that folder's :class:`~.layout.Lake`.  Jobs that
need an earlier layer rebuild it first, so every job runs on its own and its
work grows with the raw input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest
from ..operators.cleaning import cap_to_fences, invalid_trips, to_silver_shape, valid_trips
from ..operators.features import apply_standardizer, assign_split, feature_array, fit_standardizer
from ..operators.quantiles import collect_fences, fit_fences
from ..schema import CAPPED_COLUMNS, LABEL, SILVER_COLUMNS, TRAINING_FEATURES, TRIP_COLUMNS
from ..sources.sinks import jdbc_target_from_conf, next_run, publish_table, register_table, write_run
from ..sources.tables import table_path
from . import inputs, medallion
from .exploration import COMPLETE_ROW_SQL, DURATION_SQL, SILVER_EXACT_CTES, TRIPS_WITH_DURATION_CTE, silver_exact_rows
from .layout import Lake

SILVER_TABLE = "silver_taxis"
RAW_TRIPS_TABLE = "taxis"


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands raw trips unchanged as the bronze layer, replacing the previous copy."""
    lake = Lake.for_source(spark, source_dir)
    return medallion.bronze_ingest(spark, table_path(source_dir, inputs.TRIPS_TABLE), next_run(lake.bronze))


def _silver(spark: SparkSession, source_dir: str, *, exact: bool, publish: bool) -> DataFrame:
    lake = Lake.for_source(spark, source_dir)
    result = medallion.build_silver(inputs.trips(spark, source_dir), exact=exact)
    path = write_run(result.silver, lake.silver)
    written = spark.read.parquet(path)
    if publish:
        jdbc = jdbc_target_from_conf(spark)
        if jdbc is not None:
            publish_table(written, SILVER_TABLE, jdbc=jdbc)
        else:
            register_table(spark, SILVER_TABLE, path)
    return written


def silver_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans trips into the silver layer, writes the silver folder and publishes
    table ``silver_taxis``. Exact quartiles make reruns give the same rows."""
    return _silver(spark, source_dir, exact=True, publish=True)


def silver_clean_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the silver layer with exact quartiles, so every value is fixed."""
    return _silver(spark, source_dir, exact=True, publish=False)


def split_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes exact silver, then its train and test sides; returns both with ``split``."""
    lake = Lake.for_source(spark, source_dir)
    silver = silver_clean_exact(spark, source_dir)
    return medallion.split_train_test(silver, next_run(lake.split))


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact silver rows, each assigned to train (about 70%) or test with seed 42."""
    return split_layers(spark, source_dir).select(*SILVER_COLUMNS, "split")


@dataclass(frozen=True)
class Sides:
    train: DataFrame
    test: DataFrame


def _sides(spark: SparkSession, source_dir: str) -> Sides:
    split = split_layers(spark, source_dir)
    train, test = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    return Sides(train, test)


def _gold(spark: SparkSession, source_dir: str) -> medallion.TrainResult:
    lake = Lake.for_source(spark, source_dir)
    sides = _sides(spark, source_dir)
    return medallion.train_and_evaluate(
        sides.train, sides.test, TRAINING_FEATURES, model_path=next_run(lake.model("gold"))
    )


def gold_train(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains the gold forest on train rows and reports test RMSE and R²."""
    return _gold(spark, source_dir).metrics


def fit_duration_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fits the gold forest and reports each feature's share of importance."""
    result = _gold(spark, source_dir)
    return forest.feature_importances(result.model, result.path)


def predict_trip_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every test-side silver trip with the gold forest's estimate."""
    return _gold(spark, source_dir).scored_test.select(*SILVER_COLUMNS, forest.PREDICTION)


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saves the gold model, loads it back and counts identical test estimates.

    Both models score the same rows in one projection chain — the in-memory
    estimate is kept under another name before the loaded model adds its
    own — so the comparison is row by row with a single scan and no join.
    """
    lake = Lake.for_source(spark, source_dir)
    result = _gold(spark, source_dir)
    loaded = forest.load(forest.save(result.model, next_run(lake.model("round_trip"))))
    first = result.scored_test.withColumnRenamed(forest.PREDICTION, "_in_memory")
    both = forest.score(loaded, first)
    same = F.col("_in_memory").eqNullSafe(F.col(forest.PREDICTION)) & F.col("_in_memory").isNotNull()
    return both.agg(F.count("*").alias("n_scored"), F.count_if(same).alias("n_identical"))


def assemble_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each exact silver row's sixteen training features as an ordered array."""
    return feature_array(silver_exact_rows(spark, source_dir), TRAINING_FEATURES)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of the sixteen training features, fitted on exact silver."""
    silver = silver_exact_rows(spark, source_dir)
    stats = fit_standardizer(silver, TRAINING_FEATURES)
    return apply_standardizer(silver, stats, keep=[LABEL])


def regression_metrics_fixed_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE and R² of the stand-in estimate 2 + 4·distance on exact silver."""
    scored = silver_exact_rows(spark, source_dir).withColumn(
        forest.PREDICTION, F.lit(2.0) + F.lit(4.0) * F.col("trip_distance")
    )
    return forest.regression_metrics(scored).select("n_rows", "rmse", "r2")


def cap_with_train_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Splits valid trips, fits exact fences on train only, caps both sides and
    writes them with their ``split``.

    The fences are stored next to the models, so scoring can apply the same
    capping that training saw.
    """
    lake = Lake.for_source(spark, source_dir)
    shaped = to_silver_shape(valid_trips(inputs.trips(spark, source_dir)))
    split_path = write_run(assign_split(shaped), lake.staging("valid_split"), partition_by=["split"])
    sides = spark.read.parquet(split_path)
    fences = fit_fences(sides.where(F.col("split") == "train"), CAPPED_COLUMNS, exact=True)
    write_run(fences.select("column_name", "q1", "q3", "lo", "hi").coalesce(1), lake.model("train_fences"))
    capped = cap_to_fences(sides, collect_fences(fences)).select(*SILVER_COLUMNS, "split")
    path = write_run(capped, lake.table_location("capped_split"), partition_by=["split"])
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "split")


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every raw trip that cleaning drops, with the reasons."""
    lake = Lake.for_source(spark, source_dir)
    path = write_run(invalid_trips(inputs.trips(spark, source_dir)), lake.table_location("invalid_trips"))
    return spark.read.parquet(path)


def publish_raw_trips_with_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replaces table ``taxis`` with every raw trip plus its duration."""
    lake = Lake.for_source(spark, source_dir)
    rows = inputs.trips_with_duration(spark, source_dir).select(*TRIP_COLUMNS, LABEL)
    jdbc = jdbc_target_from_conf(spark)
    if jdbc is not None:
        publish_table(rows, RAW_TRIPS_TABLE, jdbc=jdbc)
        return rows
    path = write_run(rows, lake.table_location(RAW_TRIPS_TABLE))
    register_table(spark, RAW_TRIPS_TABLE, path)
    return spark.read.parquet(path)


def medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds bronze, silver, train/test and the gold model; counts per layer.

    Each stage reads the layer written before it.  Every layer goes to a new
    folder in full, so a rerun after a failure at any step rebuilds all layers
    and leaves no partial or doubled one.
    """
    lake = Lake.for_source(spark, source_dir)
    bronze, silver, split = (next_run(path) for path in (lake.bronze, lake.silver, lake.split))
    medallion.bronze_ingest(spark, table_path(source_dir, inputs.TRIPS_TABLE), bronze)
    medallion.silver_clean(
        spark,
        bronze,
        silver,
        exact=True,
        table=SILVER_TABLE,
        jdbc=jdbc_target_from_conf(spark),
    )
    medallion.split_train_test(spark.read.parquet(silver), split)
    train, test = f"{split}/split=train", f"{split}/split=test"
    medallion.gold_train(spark, train, test, next_run(lake.model("gold")))
    counts = [
        spark.read.parquet(path).agg(F.lit(layer).alias("layer"), F.count("*").alias("n_rows"))
        for layer, path in (
            ("bronze", bronze),
            ("silver", silver),
            ("train", train),
            ("test", test),
        )
    ]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above whose result is fixed.
# ---------------------------------------------------------------------------

BRONZE_INGEST_SQL = "SELECT * FROM taxi_trips"

PUBLISH_RAW_TRIPS_WITH_DURATION_SQL = f"SELECT *, {DURATION_SQL} AS duration_minutes FROM taxi_trips"

QUARANTINE_INVALID_TRIPS_SQL = (
    f"WITH {TRIPS_WITH_DURATION_CTE}, judged AS (SELECT {', '.join(TRIP_COLUMNS)}, list_filter(["
    f"CASE WHEN NOT ({COMPLETE_ROW_SQL}) THEN 'missing' END, "
    "CASE WHEN trip_distance <= 0 OR (trip_distance >= 200 AND CAST(trip_distance AS VARCHAR) <> 'nan') THEN 'distance' END, "
    "CASE WHEN duration_minutes <= 0 THEN 'duration' END, "
    "CASE WHEN passenger_count <= 0 THEN 'passengers' END], lambda x: x IS NOT NULL) AS reasons FROM trips_d) "
    "SELECT * FROM judged WHERE len(reasons) > 0"
)

REGRESSION_METRICS_FIXED_PREDICTOR_SQL = (
    f"WITH {SILVER_EXACT_CTES}, scored AS (SELECT duration_minutes AS y, "
    "2.0 + 4.0 * trip_distance AS p FROM silver) "
    "SELECT count(*) AS n_rows, sqrt(avg((y - p) * (y - p))) AS rmse, "
    "CASE WHEN count(*) = 0 OR sum((y - (SELECT avg(y) FROM scored)) ^ 2) = 0 THEN NULL "
    "ELSE 1 - sum((y - p) * (y - p)) / sum((y - (SELECT avg(y) FROM scored)) ^ 2) END AS r2 FROM scored"
)

STANDARDIZE_FEATURES_SQL = (
    f"WITH {SILVER_EXACT_CTES} SELECT "
    + ", ".join(
        f"CASE WHEN stddev_samp({c}) OVER () = 0 OR stddev_samp({c}) OVER () IS NULL THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}"
        for c in TRAINING_FEATURES
    )
    + ", duration_minutes FROM silver"
)

ASSEMBLE_TRAINING_FEATURES_SQL = (
    f"WITH {SILVER_EXACT_CTES} SELECT ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in TRAINING_FEATURES)
    + "] AS features, duration_minutes AS label FROM silver"
)
