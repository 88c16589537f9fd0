import hashlib
import os

from pyspark.sql import functions as F

from tripflow.operators.features import assign_split_by_key
from tripflow.plans import inputs, lakehouse, medallion
from tripflow.sources.sinks import overwrite_parquet, publish_table, register_table

from .compare import data_dir


def test_overwrite_twice_leaves_one_copy(spark, scratch_dir):
    path = os.path.join(scratch_dir, "layer")
    df = spark.range(100)
    overwrite_parquet(df, path)
    overwrite_parquet(df, path)
    assert spark.read.parquet(path).count() == 100


def test_bronze_ingest_is_an_unchanged_copy(spark):
    source = data_dir("sf0.001")
    lakehouse.bronze_ingest(spark, source)
    bronze = lakehouse.bronze_ingest(spark, source)
    raw = inputs.trips(spark, source)
    assert bronze.schema == raw.schema
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0


def test_registered_and_published_tables(spark, scratch_dir):
    path = os.path.join(scratch_dir, "silver_like")
    overwrite_parquet(spark.range(5), path)
    register_table(spark, "registered_t", path)
    assert spark.table("registered_t").count() == 5
    overwrite_parquet(spark.range(7), path)
    register_table(spark, "registered_t", path)
    assert spark.table("registered_t").count() == 7
    publish_table(spark.range(3), "copied_t", location=os.path.join(scratch_dir, "copied"))
    publish_table(spark.range(4), "copied_t", location=os.path.join(scratch_dir, "copied"))
    assert spark.table("copied_t").count() == 4


def test_silver_clean_publishes_its_rows(spark):
    source = data_dir("sf0.001")
    silver = lakehouse.silver_clean(spark, source)
    table = spark.table(lakehouse.SILVER_TABLE)
    assert table.count() == silver.count()
    raw_taxis = lakehouse.publish_raw_trips_with_duration(spark, source)
    assert spark.table(lakehouse.RAW_TRIPS_TABLE).count() == raw_taxis.count() == inputs.trips(spark, source).count()


def test_keyed_split_follows_the_hash_rule(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "trip_id")
    got = {r.trip_id: r.split for r in assign_split_by_key(df, "trip_id").collect()}
    for k in range(0, 3000, 37):
        bucket = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100
        assert got[k] == ("train" if bucket < 70 else "test")


def test_zero_iqr_columns_can_stay_uncapped(spark):
    trips = inputs.trips(spark, data_dir("sf0.001"))
    capped = medallion.build_silver(trips, exact=True)
    kept = medallion.build_silver(trips, exact=True, skip_zero_iqr=True)
    zero = [c for c, (lo, hi) in capped.fence_values.items() if lo == hi]
    assert zero, "the sample has mostly-zero columns"
    for c in zero:
        assert capped.silver.select(F.countDistinct(c)).first()[0] == 1
        assert kept.silver.select(F.countDistinct(c)).first()[0] >= 1
    assert capped.silver.count() == kept.silver.count()
