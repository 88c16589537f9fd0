"""Command-line runner: ``python -m tripflow JOB SOURCE_DIR [options]``.

Runs one job over a folder of raw tables and either shows its first rows or
writes the whole result as Parquet.  Cluster settings (master, memory, shared
folders) come from ``spark-submit`` or the environment as usual; the options
here only name the lake and checkpoint folders when the session lacks them.
The runner starts its session without the Spark web UI.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import evaluation, exploration, history, lakehouse, ranges, serving, streams, traffic
from .plans.layout import LAKE_ROOT_CONF

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(value: object) -> bool:
    """Whether a value is a public function from a session and a folder to a DataFrame."""
    if not inspect.isfunction(value) or value.__name__.startswith("_"):
        return False
    signature = inspect.signature(value)
    first, more = list(signature.parameters.values())[:2], list(signature.parameters.values())[2:]
    return (
        [p.name for p in first] == ["spark", "source_dir"]
        and all(p.default is not p.empty for p in more)
        and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Job] = {
    name: value
    for module in (exploration, lakehouse, serving, streams, evaluation, history, ranges, traffic)
    for name, value in vars(module).items()
    if _is_job(value)
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tripflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job to run: " + ", ".join(sorted(JOBS)))
    parser.add_argument("source_dir", help="folder holding taxi_trips, trip_requests and eta_requests")
    parser.add_argument("--lake-root", help="root folder of layers, models and logs (when not set in the session)")
    parser.add_argument("--checkpoint-dir", help="shared folder for lineage cuts (when not set in the session)")
    parser.add_argument("--output", help="write the whole result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"tripflow-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.lake_root and not spark.conf.get(LAKE_ROOT_CONF, None):
        spark.conf.set(LAKE_ROOT_CONF, args.lake_root)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
