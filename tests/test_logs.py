import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tripflow.sources import logs
from tripflow.sources.logs import append_new_keys, read_log, rename_once, without_logged_keys


def test_keyed_append_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    schema = "id long, v string, x double"
    first = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0)], schema)
    append_new_keys(first, path, ["id", "v"])
    append_new_keys(first, path, ["id", "v"])
    append_new_keys(spark.createDataFrame([(2, "a", 9.0), (2, "b", 3.0)], schema), path, ["id", "v"])
    assert sorted(tuple(r) for r in read_log(spark, path).collect()) == [(1, "a", 1.0), (2, "a", 2.0), (2, "b", 3.0)]
    assert len(os.listdir(path)) == 2, "an append without new keys leaves no batch"


def test_writers_at_the_same_time_log_each_key_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    feeds = [spark.range(start, start + 300).withColumn("writer", F.lit(start)) for start in (0, 100, 200, 300)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda feed: append_new_keys(feed, path, ["id"]), feeds))
    assert sorted(r.id for r in read_log(spark, path).collect()) == list(range(600))
    assert not [name for name in os.listdir(path) if name.startswith("_")]


def test_looking_up_keys_does_not_shuffle_the_log(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    append_new_keys(spark.range(1000).withColumn("v", F.lit("a")), path, ["id", "v"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(500, 1500).withColumn("v", F.when(F.col("id") % 2 == 0, "a").otherwise("b"))
        new = without_logged_keys(rows, path, ["id", "v"])
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert new.count() == 750
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_a_folder_is_renamed_once(spark, scratch_dir):
    for rename in (rename_once, lambda s, a, b: logs._rename_in_hadoop(s, *(logs._file_system(s, p)[1] for p in (a, b)))):
        for name in ("a", "b"):
            spark.range(1).write.mode("overwrite").parquet(f"{scratch_dir}/{name}")
        target = f"{scratch_dir}/{rename.__name__}"
        assert rename(spark, f"{scratch_dir}/a", target) and not rename(spark, f"{scratch_dir}/b", target)
        assert spark.read.parquet(target).count() == spark.read.parquet(f"{scratch_dir}/b").count() == 1
