"""Ranges for pre-trip estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest
from ..operators.cleaning import cap_to_fences
from ..operators.features import assign_split
from ..operators.quantiles import collect_fences, fit_fences
from ..operators.ranges import with_ranges
from ..schema import LABEL, PRETRIP_FEATURES
from ..sources.sinks import complete_run, next_run, write_run
from . import inputs
from .evaluation import pretrip_fields
from .layout import Lake
from .serving import new_model_version, scorable_eta_requests

RANGE_MODEL = "pretrip_ranges"

#: Share of the train trips that the forest learns from; the others calibrate its ranges.
LEARNING_SHARE = 0.7


def calibrate_eta_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test trips with the range of minutes that the job expects for their fields.

    Forest and ranges learn from separate parts of the train trips and are saved as
    one model. It also writes a range for every pre-trip request that can be scored.
    """
    lake = Lake.for_source(spark, source_dir)
    rows = assign_split(pretrip_fields(inputs.trips(spark, source_dir)).select(*PRETRIP_FEATURES, LABEL))
    rows = rows.withColumn("learned", F.rand(43) < LEARNING_SHARE)
    trips = spark.read.parquet(write_run(rows, lake.staging("range_trips"), partition_by=["split"]))
    train = trips.where("split = 'train'")
    learned = train.where("learned")
    fences = collect_fences(fit_fences(learned, [LABEL, "trip_distance"], exact=True))
    pipeline = forest.duration_forest(PRETRIP_FEATURES, model_version=new_model_version(RANGE_MODEL))
    model = with_ranges(forest.fit(pipeline, cap_to_fences(learned, fences)), train.where("NOT learned"))
    complete_run(spark, forest.save(model, next_run(lake.model(RANGE_MODEL))))
    requests = forest.score(model, scorable_eta_requests(inputs.eta_requests(spark, source_dir)))
    write_run(requests.select("request_id", "low", "high", forest.VERSION_COLUMN), lake.table_location("eta_ranges"))
    return forest.score(model, trips.where("split = 'test'")).select(*PRETRIP_FEATURES, LABEL, "low", "high")
