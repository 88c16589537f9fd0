"""Append-only logs that hold each key once, for batch jobs and streams alike.

A log is a folder of numbered batches. A writer stages its new rows and then
renames the staged folder to the next number, which is one atomic step and fails
if another writer took the number first. That writer's rows are then compared as
well, and the rename is tried again. So readers see whole batches only, a writer
that dies leaves nothing behind that counts, and two writers never log a key
twice. The file system has to rename folders atomically, as HDFS and local or
network disks do.

Every batch is bucketed by key. Looking up new keys moves the new rows to the
buckets and reads the keys of the log in place, without a shuffle.
"""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Buckets of every batch. It must stay the same as long as a log is in use.
LOG_BUCKETS = 16


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(where)


def _batches(spark: SparkSession, path: str) -> list[int]:
    files, _ = _file_system(spark, path)
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")) or []
    return sorted(int(re.search(r"\d+$", f.getPath().getName()).group()) for f in found)


def _rename_in_hadoop(spark: SparkSession, source, target) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(source.toUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(source, target, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def rename_once(spark: SparkSession, source: str, target: str) -> bool:
    """Renames folder ``source`` to ``target``; False if ``target`` exists."""
    _, source = _file_system(spark, source)
    _, target = _file_system(spark, target)
    if source.toUri().getScheme() != "file":
        return _rename_in_hadoop(spark, source, target)
    # Hadoop's local file system would copy into an existing folder.
    source, target = (unquote(urlparse(p.toUri().toString()).path) for p in (source, target))
    try:
        os.rename(source, target)
    except OSError:
        if os.path.isdir(target):
            return False
        raise
    return True


def read_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of the log at ``path``. Without a ``schema`` it must have some."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop("batch")


def without_logged_keys(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` the log at ``path``, which exists, does not hold."""
    spark, table = rows.sparkSession, f"log_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    names = ", ".join(f"`{k}`" for k in keys)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
        f"CLUSTERED BY ({names}) INTO {LOG_BUCKETS} BUCKETS LOCATION '{path}'"
    )
    try:
        return rows.join(spark.table(table), keys, "left_anti").select(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table}")  # the files stay


def _stage(rows: DataFrame, path: str, keys: list[str]) -> str:
    spark, name = rows.sparkSession, f"staged_{uuid.uuid4().hex}"
    folder = f"{path}/_{name}"
    in_buckets = rows.repartition(LOG_BUCKETS, *keys).write.format("parquet").bucketBy(LOG_BUCKETS, *keys)
    in_buckets.option("path", folder).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    return folder


def append_new_keys(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Appends the ``rows``, whose ``keys`` are distinct, that the log at ``path``
    does not hold yet.

    The log is created on first use and earlier rows are never rewritten. A rerun
    after an interrupted append, or of a micro-batch, adds nothing twice.
    """
    spark, staged = rows.sparkSession, None
    while True:
        batches = _batches(spark, path)
        new = without_logged_keys(rows, path, keys) if batches else rows
        earlier, staged = staged, _stage(new, path, keys)
        if earlier:
            _delete(spark, earlier)
        written = spark.read.schema(rows.schema).parquet(staged)
        if batches and written.isEmpty():
            return _delete(spark, staged)
        if rename_once(spark, staged, f"{path}/batch={(batches or [0])[-1] + 1:09d}"):
            return None
        rows = written


def _delete(spark: SparkSession, folder: str) -> None:
    """Removes a folder that this append has staged."""
    files, where = _file_system(spark, folder)
    files.delete(where, True)
