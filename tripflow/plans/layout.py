"""Where each layer, model, log and checkpoint of one trip dataset lives."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ..sources.sinks import current_run

LAKE_ROOT_CONF = "spark.tripflow.lakeRoot"


def lake_root(spark: SparkSession) -> str:
    """Shared root folder for all layers.

    Taken from the session setting ``spark.tripflow.lakeRoot`` when present,
    else a ``tripflow`` folder in the session's SQL warehouse, which a cluster
    points at shared storage.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tripflow"


def staging_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for lineage cuts, if any.

    Read from ``spark.checkpoint.dir``; intermediate tables written only to
    cut lineage (parsed requests, scored batches, split staging) go there.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


@dataclass(frozen=True)
class Lake:
    """Paths of the layers derived from one source folder of raw tables.

    Every job writes a layer or model to a new folder. The paths here are those
    of the latest complete one, as found when the path is asked for. Earlier
    folders are kept, so a job that began with them can finish; remove them when
    no job that old is running.
    """

    root: str
    staging_base: str | None = None
    spark: SparkSession | None = field(default=None, compare=False, repr=False)

    def _latest(self, path: str) -> str:
        return current_run(self.spark, path) if self.spark else path

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Lake":
        """The lake of a source folder: one sub-folder per distinct source path,
        so layers built from different inputs never mix."""
        norm = source_dir.rstrip("/")
        tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
        folder = f"{os.path.basename(norm) or 'source'}-{tag}"
        shared = staging_root(spark)
        return cls(
            f"{lake_root(spark)}/{folder}",
            f"{shared}/tripflow-staging/{folder}" if shared else None,
            spark,
        )

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def bronze(self) -> str:
        return self._latest(self.path("bronze", "taxi"))

    @property
    def silver(self) -> str:
        return self._latest(self.path("silver", "cleaned"))

    @property
    def split(self) -> str:
        """Train and test rows, written once as ``split=train`` and ``split=test``."""
        return self._latest(self.path("silver", "split"))

    @property
    def train(self) -> str:
        return self.split + "/split=train"

    @property
    def test(self) -> str:
        return self.split + "/split=test"

    def table_location(self, table: str) -> str:
        return self._latest(self.path("tables", table))

    def model(self, name: str) -> str:
        return self._latest(self.path("gold", "models", name))

    @property
    def logs(self) -> str:
        return self.path("logs")

    def log(self, name: str) -> str:
        return f"{self.logs}/{name}"

    def staging(self, name: str) -> str:
        """Intermediate tables that only cut lineage: in the session's
        checkpoint folder when one is set, else inside the lake."""
        if self.staging_base:
            return self._latest(f"{self.staging_base}/{name}")
        return self._latest(self.path("staging", name))

    def stream(self, name: str) -> str:
        return self.path("streams", name)
