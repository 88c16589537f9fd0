"""Recent traffic as a feature of trips, and a pre-trip model that knows it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forest
from ..operators.cleaning import cap_to_fences, valid_trips
from ..operators.quantiles import collect_fences, fit_fences
from ..operators.traffic import with_recent_traffic
from ..schema import DROPOFF, LABEL, PICKUP, PRETRIP_FEATURES
from ..sources.sinks import complete_run, next_run, write_run
from . import inputs
from .exploration import VALID_TRIPS_CTE
from .layout import Lake
from .serving import new_model_version

TRAFFIC_MODEL = "traffic"
PACES = ["zone_pace", "city_pace"]

#: Trips picked up in this month test the models, earlier ones train them.
TEST_MONTH = dt.date(2025, 6, 1)

# A zone without recent trips has the pace of the city; -1 says that none is known.
PACE_PREP_SQL = (
    "SELECT * EXCEPT (zone_pace, city_pace), coalesce(zone_pace, city_pace, -1D) AS zone_pace, "
    "coalesce(city_pace, -1D) AS city_pace FROM __THIS__"
)

_TRIP = [PICKUP, DROPOFF, "passenger_count", "trip_distance", "PULocationID", "DOLocationID", LABEL]


def recent_traffic_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips with the number and pace of the trips that ended in the hour
    before their pickup, in their zone and in the city."""
    return with_recent_traffic(valid_trips(inputs.trips(spark, source_dir)).select(*_TRIP))


def compare_traffic_model(trips: DataFrame, month: dt.date, model_path: str) -> list[tuple[str, int, int, float]]:
    """``(features, n_train, n_test, rmse)`` of a forest with the pre-trip fields and
    of one that also has the paces. The second is saved at ``model_path``.

    ``trips`` hold these columns, the label and ``month``, that of their pickup.
    Fences of the training trips cap both sides. Without trips on either side
    nothing is fitted.
    """
    train, test = trips.where(F.col("month") < F.lit(month)), trips.where(F.col("month") == F.lit(month))
    n_train, n_test = train.count(), test.count()
    if not n_train or not n_test:
        return []
    fences = collect_fences(fit_fences(train, [LABEL, "trip_distance"], exact=True))
    train, test = cap_to_fences(train, fences), cap_to_fences(test, fences)
    pretrip = forest.fit(forest.duration_forest(PRETRIP_FEATURES), train)
    with_paces = forest.duration_forest(
        [*PRETRIP_FEATURES, *PACES], prep_statement=PACE_PREP_SQL, model_version=new_model_version(TRAFFIC_MODEL)
    )
    traffic = forest.fit(with_paces, train)
    complete_run(trips.sparkSession, forest.save(traffic, model_path))
    return [
        (name, n_train, n_test, forest.regression_metrics(forest.score(model, test)).first()["rmse"])
        for name, model in (("pretrip", pretrip), ("traffic", traffic))
    ]


def train_traffic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains pre-trip estimates that know recent traffic, and compares them on the
    trips of the last month with estimates that don't."""
    lake = Lake.for_source(spark, source_dir)
    rows = recent_traffic_features(spark, source_dir).select(
        "trip_distance",
        F.hour(PICKUP).alias("pickup_hour"),
        F.weekday(PICKUP).alias("day_of_week"),
        "passenger_count",
        "PULocationID",
        "DOLocationID",
        LABEL,
        *PACES,
        F.trunc(PICKUP, "month").alias("month"),
    )
    trips = spark.read.parquet(write_run(rows, lake.staging("traffic_trips")))
    return spark.createDataFrame(
        compare_traffic_model(trips, TEST_MONTH, next_run(lake.model(TRAFFIC_MODEL))),
        "features string, n_train long, n_test long, rmse double",
    )


# Reference SQL (DuckDB dialect): every trip meets the trips of its last hour.
RECENT_TRAFFIC_FEATURES_SQL = (
    f"WITH {VALID_TRIPS_CTE}, numbered AS (SELECT *, row_number() OVER () AS id FROM valid), "
    "recent AS (SELECT a.id, count(*) AS city_trips, sum(b.duration_minutes) / sum(b.trip_distance) AS city_pace, "
    "count(*) FILTER (WHERE a.PULocationID = b.PULocationID) AS zone_trips, "
    "sum(b.duration_minutes) FILTER (WHERE a.PULocationID = b.PULocationID) "
    "/ sum(b.trip_distance) FILTER (WHERE a.PULocationID = b.PULocationID) AS zone_pace "
    f"FROM numbered a JOIN numbered b ON b.{DROPOFF} >= a.{PICKUP} - INTERVAL 1 HOUR AND b.{DROPOFF} < a.{PICKUP} "
    "GROUP BY a.id) "
    f"SELECT {', '.join(_TRIP)}, coalesce(zone_trips, 0), zone_pace, coalesce(city_trips, 0), city_pace "
    "FROM numbered LEFT JOIN recent USING (id)"
)
