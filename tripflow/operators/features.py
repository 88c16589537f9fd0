"""Feature packing, z-score standardisation and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LABEL


def feature_array(df: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """``(features ARRAY<DOUBLE>, label)``: the features in order, as doubles.

    Category codes stay plain numbers.  The order is the one the model's
    assembler uses, so element ``i`` is feature ``features[i]``.
    """
    if label in features:
        raise ValueError(f"the label {label!r} must not be among the features")
    return df.select(
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def fit_standardizer(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column, in one aggregate.

    The result is two numbers per column, so it is collected to build the
    scaling expressions.
    """
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def apply_standardizer(
    df: DataFrame, stats: dict[str, tuple[float | None, float | None]], keep: list[str] | None = None
) -> DataFrame:
    """``(x − mean) / stddev`` per column, 0 where the deviation is 0 or undefined."""
    exprs = []
    for c, (mean, std) in stats.items():
        x = F.col(c).cast("double")
        if mean is None or std is None or std == 0.0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(std)
        exprs.append(z.alias(c))
    return df.select(*exprs, *(keep or []))


def assign_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from a seeded uniform draw per row.

    The draw ignores row values, so each copy of a repeated row is placed on
    its own.  ``rand`` is seeded per input partition; over a deterministic
    input such as a Parquet scan a retried task draws the same numbers, so
    every row lands on exactly one side even when tasks are re-run.
    """
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def assign_split_by_key(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``split`` from a hash of ``<seed>:<key>``, for tables with a key.

    The side depends only on the key: the MD5 of the text ``<seed>:<key>``,
    its first 8 hex digits read as an integer, modulo 100, below
    ``100·train_fraction`` means train.  Reproducible across runs, engines and
    partitionings, and every copy of a key lands on the same side.
    """
    bucket = F.conv(
        F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8), 16, 10
    ).cast("long") % 100
    return df.withColumn(
        "split", F.when(bucket < F.lit(round(train_fraction * 100)), F.lit("train")).otherwise(F.lit("test"))
    )
