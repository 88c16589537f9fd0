"""Recent traffic, the model that knows it, merged trip history and calibrated ranges."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tripflow.operators import forest
from tripflow.operators import traffic as traffic_operator
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.ranges import with_ranges
from tripflow.operators.traffic import with_recent_traffic
from tripflow.plans import inputs, ranges, serving, traffic
from tripflow.plans.history import merged_trips
from tripflow.plans.layout import Lake
from tripflow.schema import DROPOFF, LABEL, PICKUP, PRETRIP_FEATURES, TRIP_COLUMNS

from .compare import data_dir
from .trips import trip, trips_frame

TEN = dt.datetime(2025, 1, 6, 10)


def ride(begin: dt.datetime, end: dt.datetime, miles: float = 1.0, zone: int = 7) -> tuple:
    return trip(**{PICKUP: begin, DROPOFF: end, "trip_distance": miles, "PULocationID": zone})


def test_only_trips_of_the_last_hour_count_as_recent(spark):
    minute, tick = dt.timedelta(minutes=1), dt.timedelta(microseconds=1)
    rows = [
        ride(TEN, TEN + 9 * minute),
        ride(TEN - 70 * minute, TEN - 60 * minute, 2.0),
        ride(TEN - 40 * minute, TEN - 20 * minute, 3.0),
        ride(TEN - 5 * minute, TEN),
        ride(TEN - 80 * minute, TEN - 60 * minute - tick),
        ride(TEN - 30 * minute, TEN - tick, 5.0, zone=8),
    ]
    found = with_recent_traffic(valid_trips(trips_frame(spark, rows))).where(F.col(PICKUP) == F.lit(TEN)).collect()
    assert [(r.zone_trips, r.zone_pace, r.city_trips) for r in found] == [(2, 6.0, 3)]
    seconds = 10 * 60 + 20 * 60 + 30 * 60 - 1  # the last trip is cut to whole seconds
    assert found[0].city_pace == pytest.approx(seconds / 60 / 10)


def test_recent_traffic_equals_brute_force_around_hours_and_days(spark):
    draw = random.Random(5)
    start = dt.datetime(1969, 12, 31, 22)
    rows = []
    for _ in range(300):
        begin = start + dt.timedelta(seconds=draw.randrange(0, 4 * 3600, 300), microseconds=draw.choice([0, 0, 1, 999_999]))
        rows.append(ride(begin, begin + dt.timedelta(seconds=draw.randrange(300, 4000, 300)), draw.choice([0.5, 2.0]), draw.choice([1, 1, 264])))
    rows += rows[:20]
    trips = valid_trips(trips_frame(spark, rows))
    known = trips.collect()
    got = with_recent_traffic(trips).collect()
    assert len(got) == len(rows)
    for row in got:
        for area in ("zone", "city"):
            recent = [
                t
                for t in known
                if row[PICKUP] - dt.timedelta(hours=1) <= t[DROPOFF] < row[PICKUP] and (area == "city" or t.PULocationID == row.PULocationID)
            ]
            assert row[f"{area}_trips"] == len(recent)
            pace = sum(t[LABEL] for t in recent) / sum(t.trip_distance for t in recent) if recent else None
            assert row[f"{area}_pace"] == (pytest.approx(pace) if recent else None)


def test_clock_hours_are_divided_among_tasks_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(traffic_operator, "TASK_TRIPS", 100)
    minute = dt.timedelta(minutes=1)
    trips = valid_trips(trips_frame(spark, [ride(TEN + k * minute, TEN + (k + 7) * minute) for k in range(1000)]))
    found = with_recent_traffic(trips)
    sizes = [r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 200
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_trips_within_a_span_of_hours_are_shuffled_once(spark):
    minute = dt.timedelta(minutes=1)
    within = [ride(TEN + k * minute, TEN + (k + 7) * minute) for k in range(50)]
    across = [ride(TEN + 70 * minute, TEN + 80 * minute), ride(TEN + 115 * minute, TEN + 125 * minute)]
    found = with_recent_traffic(valid_trips(trips_frame(spark, within + across)))
    assert len(found.collect()) == 52
    plan = found._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while "Exchange" not in plan.nodeName():
        plan = plan.children().head() if plan.children().nonEmpty() else plan.plan()
    assert plan.metrics().apply("shuffleRecordsWritten").value() == 50 + 2 * 2


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_recent_traffic_of_long_trips_and_repeats_in_any_time_zone(spark, zone):
    hour = dt.timedelta(hours=1)
    summer = dt.datetime(2025, 7, 6, 11, 30)
    rows = [ride(summer - 30 * hour, summer - hour, 20.0), ride(summer, summer + hour), ride(summer, summer + hour)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = with_recent_traffic(valid_trips(trips_frame(spark, rows))).collect()
        assert with_recent_traffic(valid_trips(trips_frame(spark, []))).collect() == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted((r[PICKUP], r.zone_trips, r.zone_pace, r.city_trips, r.DOLocationID is None) for r in found) == [
        (summer - 30 * hour, 0, None, 0, False),
        (summer, 1, 29 * 60 / 20, 1, False),
        (summer, 1, 29 * 60 / 20, 1, False),
    ]


def test_all_recent_traffic_is_found_with_one_sort(spark):
    trips = valid_trips(trips_frame(spark, [ride(TEN, TEN + dt.timedelta(minutes=7))]))
    plan = with_recent_traffic(trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_traffic_model_learns_from_earlier_trips_only(spark, scratch_dir):
    rows = traffic.train_traffic_model(spark, data_dir("sf0.001")).collect()
    trips = valid_trips(inputs.trips(spark, data_dir("sf0.001")))
    before, june = F.col(PICKUP) < "2025-06-01", F.trunc(PICKUP, "month") == "2025-06-01"
    assert {(r.features, r.n_train, r.n_test) for r in rows} == {
        (name, trips.where(before).count(), trips.where(june).count()) for name in ("pretrip", "traffic")
    }
    lake = Lake.for_source(spark, data_dir("sf0.001"))
    model = forest.load(lake.model(traffic.TRAFFIC_MODEL))
    assert forest.model_version(model).startswith("traffic-")
    assert forest.feature_names(model) == [*PRETRIP_FEATURES, *traffic.PACES]
    staged = spark.read.parquet(lake.staging("traffic_trips"))
    assert traffic.compare_traffic_model(staged, dt.date(1990, 1, 1), f"{scratch_dir}/none") == []


def test_history_holds_equal_trips_once(spark):
    odd = {"trip_distance": math.nan, "extra": -0.0, "store_and_fwd_flag": None}
    feed = [trip(), trip(), trip(**odd), trip(**odd | {"extra": 0.0}), trip(store_and_fwd_flag="n"), trip(store_and_fwd_flag="N ")]
    late = trip(**{PICKUP: dt.datetime(2025, 1, 6, 8, 0, 0, 1)})
    rows = merged_trips(trips_frame(spark, feed), trips_frame(spark, [trip(), late, late])).collect()
    assert sorted((r.n_feed, r.n_requests) for r in rows) == [(0, 2), (1, 0), (1, 0), (2, 0), (2, 1)]
    assert rows[0].__fields__ == [*TRIP_COLUMNS, "n_feed", "n_requests"]
    nothing = trips_frame(spark, [])
    assert merged_trips(nothing, nothing).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranges_hold_nine_trips_in_ten(spark, folder):
    source = data_dir(folder)
    rows = ranges.calibrate_eta_ranges(spark, source).collect()
    lake = Lake.for_source(spark, source)
    trips = spark.read.parquet(lake.staging("range_trips"))
    assert len(rows) == trips.where("split = 'test'").count()
    assert all(0 <= r.low <= r.high < math.inf for r in rows)
    held = sum(r.low <= r[LABEL] <= r.high for r in rows) / len(rows)
    assert held >= 0.9 - (0.01 + 3 / math.sqrt(len(rows)))
    lo, hi = trips.where("split = 'train'").agg(F.percentile_approx(LABEL, [0.05, 0.95])).first()[0]
    assert sum(r.high - r.low for r in rows) / len(rows) < hi - lo
    by_fields = {}
    for r in rows:
        assert by_fields.setdefault(tuple(r[c] for c in PRETRIP_FEATURES), (r.low, r.high)) == (r.low, r.high)


def test_every_scorable_request_gets_a_range_from_the_saved_model(spark):
    source = data_dir("sf0.001")
    ranges.calibrate_eta_ranges(spark, source)
    lake = Lake.for_source(spark, source)
    requests = serving.scorable_eta_requests(inputs.eta_requests(spark, source))
    written = spark.read.parquet(lake.table_location("eta_ranges"))
    model = forest.load(lake.model(ranges.RANGE_MODEL))
    again = forest.score(model, requests).select("request_id", "low", "high", forest.VERSION_COLUMN)
    assert sorted(written.collect()) == sorted(again.collect())
    assert forest.model_version(model).startswith("pretrip_ranges-")


def test_ranges_need_trips_of_their_own(spark):
    rows = [(2.0, 8, 0, 1, 7, 9, 10.0 + k % 3) for k in range(20)]
    trips = spark.createDataFrame(rows, [*PRETRIP_FEATURES, LABEL])
    model = forest.duration_forest(PRETRIP_FEATURES).fit(trips)
    with pytest.raises(ValueError, match="not learned"):
        with_ranges(model, trips.limit(0))
