"""Writers: full-replace Parquet layers and published tables."""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


_RUN = "/run-"
_COMPLETE = "_COMPLETE"


def next_run(path: str) -> str:
    """A new folder for the dataset at ``path``, next to its earlier runs.

    Jobs that write a dataset at the same time get different folders, and what
    others still read stays in place.
    """
    dataset = re.sub(rf"{_RUN}\d{{20}}-[0-9a-f]{{8}}$", "", path)
    return f"{dataset}{_RUN}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def complete_run(spark: SparkSession, path: str) -> str:
    """Marks the run at ``path`` as complete, which makes it the current one."""
    marker = _hadoop_path(spark, f"{path}/{_COMPLETE}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()
    return path


def current_run(spark: SparkSession, path: str) -> str:
    """The latest complete run of the dataset at ``path``; ``path`` if it has none."""
    folder = _hadoop_path(spark, path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(_hadoop_path(spark, f"{path}{_RUN}*/{_COMPLETE}")) or []
    return max((f.getPath().getParent().toString() for f in found), default=path)


def write_run(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as a new run of the dataset at ``path``; returns the run's folder."""
    return complete_run(df.sparkSession, overwrite_parquet(df, next_run(path), partition_by=partition_by))


def overwrite_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> str:
    """Replace the dataset at ``path`` in full with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings of a database that receives published tables."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int = 8


def publish_table(
    df: DataFrame,
    table: str,
    *,
    jdbc: JdbcTarget | None = None,
    location: str | None = None,
) -> None:
    """Replace the contents of database table ``table`` with ``df``.

    With a :class:`JdbcTarget` the rows go to that database over JDBC, with
    batched inserts from at most ``num_partitions`` parallel connections.
    Without one, the table is an external Parquet table of the Spark catalog
    at ``location``, so it is visible to ``spark.table`` and to SQL.
    """
    if jdbc is not None:
        (
            df.write.mode("overwrite")
            .option("batchsize", jdbc.batch_size)
            .option("numPartitions", jdbc.num_partitions)
            .option("truncate", "false")
            .jdbc(jdbc.url, table, properties=dict(jdbc.properties))
        )
        return
    writer = df.write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def jdbc_target_from_conf(spark: SparkSession, prefix: str = "spark.tripflow.jdbc") -> JdbcTarget | None:
    """A JDBC target described by session settings ``<prefix>.url``, ``.user``, ...

    Returns None when no URL is configured, in which case tables are published
    to the Spark catalog instead.
    """
    url = spark.conf.get(f"{prefix}.url", None)
    if not url:
        return None
    props = {}
    for name in ("user", "password", "driver"):
        value = spark.conf.get(f"{prefix}.{name}", None)
        if value:
            props[name] = value
    connections = int(spark.conf.get(f"{prefix}.connections", "8"))
    return JdbcTarget(url=url, properties=props, num_partitions=connections)


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Points catalog table ``table`` at the Parquet dataset already at ``path``.

    Publishing a layer that has just been written this way costs no second
    copy of the data; the table shows whatever the folder holds.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
