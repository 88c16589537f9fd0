"""Quartiles and IQR fences of numeric columns.

Two methods with the same output shape ``(column_name, q1, median, q3)``:

* :func:`exact_quartiles` gives the q-quantile as the smallest value ``v`` with
  at least ``q·N`` values ``<= v`` — always a data value, never interpolated.
  Values are counted once per distinct value (combined map-side). Columns with
  very many of them are divided until the parts that hold a quartile are small
  enough for one task to rank.
* :func:`approx_quartiles` uses Spark's mergeable quantile sketch
  (``percentile_approx``) with a bounded rank error, in one pass and fixed
  memory per task — the method for production-sized input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cleaning import Fences

QUARTILES = (0.25, 0.5, 0.75)

# Distinct values that one task ranks. A column with more is divided first.
RANKED_VALUES = 1_000_000

# Parts of about equally many distinct values into which it is divided each time.
DIVISION_PARTS = 256


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` for every non-NULL value of the columns."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in columns
            ]
        )
    ).alias("kv")
    return df.select(pairs).select("kv.*").where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n)``: how often each distinct value occurs."""
    return _long_values(df, columns).groupBy("column_name", "value").agg(F.count("*").alias("n"))


def divide_values(values: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Adds ``part``, which rises with ``value`` and divides the distinct values
    of each key into about ``parts`` equal shares.

    The splitters come from a sketch of the values. They are fixed here once, so
    that every later step sees the same parts; their error only makes some parts
    larger than others.
    """
    probs = F.array(*[F.lit(k / parts) for k in range(parts)])
    splitters = values.groupBy(*keys).agg(F.percentile_approx("value", probs, 10 * parts).alias("splitters"))
    fixed = values.sparkSession.createDataFrame(splitters.collect(), splitters.schema)
    part = F.size(F.filter("splitters", lambda s: s <= F.col("value")))
    return values.join(F.broadcast(fixed), keys).withColumn("part", part).drop("splitters")


@dataclass(frozen=True)
class _Range:
    """Values of one key that hold at least one of its quartiles."""

    key: tuple
    lo: float
    hi: float
    #: Rows with a value below ``lo``.
    start: int
    #: Distinct values from ``lo`` to ``hi``.
    size: int
    #: For each quartile its rank among the key's rows, or None if it lies elsewhere.
    ranks: tuple[int | None, ...]

    def narrowed(self, parts: list) -> list["_Range"]:
        """The ``parts``, in order of their values, that hold the quartiles."""
        out, start = [], self.start
        for p in parts:
            held = tuple(r if r is not None and start < r <= start + p["n"] else None for r in self.ranks)
            if any(held):
                out.append(_Range(self.key, p["lo"], p["hi"], start, p["size"], held))
            start += p["n"]
        return out


def quartiles_of_counts(counts: DataFrame, keys: list[str], *, ranked_values: int = RANKED_VALUES) -> list[tuple]:
    """``(*keys, q1, median, q3)`` of the values in ``(*keys, value, n)``.

    A key with at most ``ranked_values`` distinct values is ranked in one task.
    The values of others are divided, again and again, and only the parts that
    hold a quartile are kept, until these are small enough. The driver sees the
    sums of a few hundred parts for each such key.
    """
    spark = counts.sparkSession
    key_schema = counts.select(*keys).schema
    totals = [F.count(F.lit(1)).alias("size"), F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")]

    def within(ranges: list[_Range]) -> DataFrame:
        schema = T.StructType(list(key_schema.fields)).add("range", "integer").add("lo", "double").add("hi", "double").add("start", "long")
        for k in range(len(QUARTILES)):
            schema = schema.add(f"rank{k}", "long")
        rows = [(*r.key, i, r.lo, r.hi, r.start, *r.ranks) for i, r in enumerate(ranges)]
        held = counts.join(F.broadcast(spark.createDataFrame(rows, schema)), keys)
        return held.where(F.col("value").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")

    ranges = [
        _Range(tuple(r[k] for k in keys), r["lo"], r["hi"], 0, r["size"], tuple(-(-r["n"] * k // 4) for k in (1, 2, 3)))
        for r in counts.groupBy(*keys).agg(*totals).collect()
    ]
    while wide := [r for r in ranges if r.size > ranked_values]:
        parts = divide_values(within(wide), ["range"], DIVISION_PARTS).groupBy("range", "part").agg(*totals)
        found: dict[int, list] = {}
        for p in sorted(parts.collect(), key=lambda p: (p["range"], p["part"])):
            found.setdefault(p["range"], []).append(p)
        ranges = [r for r in ranges if r.size <= ranked_values]
        ranges += [part for i, r in enumerate(wide) for part in r.narrowed(found[i])]
    if not ranges:
        return []
    running = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = within(ranges).withColumn("cum", F.col("start") + F.sum("n").over(running))
    quartiles = [F.min(F.when(F.col("cum") >= F.col(f"rank{k}"), F.col("value"))) for k in range(len(QUARTILES))]
    return [tuple(r) for r in ranked.groupBy(*keys).agg(*quartiles).collect()]


def exact_quartiles(df: DataFrame, columns: list[str], *, ranked_values: int = RANKED_VALUES) -> DataFrame:
    """Exact first quartile, median and third quartile of each column.

    The q-quantile of N values is the smallest value v with at least q·N
    values ``<= v`` — always a data value, never interpolated. The values are
    first counted per ``(column, value)`` — one scan, combined map-side, so a
    value repeated by a third of the rows is a single counter. The result is
    computed eagerly; every requested column gets a row, with NULL quartiles
    when it has no values.
    """
    counts = value_counts(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {row[0]: row for row in quartiles_of_counts(counts, ["column_name"], ranked_values=ranked_values)}
    finally:
        counts.unpersist()
    return df.sparkSession.createDataFrame(
        [found.get(c, (c, None, None, None)) for c in columns],
        "column_name string, q1 double, median double, q3 double",
    )


def approx_quartiles(df: DataFrame, columns: list[str], rel_error: float = 0.01) -> DataFrame:
    """Quartiles from a quantile sketch whose rank error is at most ``rel_error·N``.

    All columns are sketched in a single aggregate: one scan, partial sketches
    merged after the shuffle.
    """
    accuracy = max(1, math.ceil(1.0 / rel_error))
    probs = F.array(*[F.lit(q) for q in QUARTILES])
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)
        ]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"q{i}")[0].alias("q1"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q3"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(entries))


def with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Adds ``lo = q1 − k·IQR`` and ``hi = q3 + k·IQR``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"lo": F.col("q1") - F.lit(k) * iqr, "hi": F.col("q3") + F.lit(k) * iqr}
    )


def collect_fences(fence_df: DataFrame) -> Fences:
    """The fences as a small dict, one entry per column (a handful of rows)."""
    return {r["column_name"]: (r["lo"], r["hi"]) for r in fence_df.select("column_name", "lo", "hi").collect()}


def fit_fences(
    df: DataFrame, columns: list[str], *, exact: bool, rel_error: float = 0.01, k: float = 1.5
) -> DataFrame:
    """``(column_name, q1, median, q3, lo, hi)`` fitted on ``df``."""
    q = exact_quartiles(df, columns) if exact else approx_quartiles(df, columns, rel_error)
    return with_fences(q, k)


def fence_report(df: DataFrame, fence_rows: list) -> DataFrame:
    """``(column_name, q1, [median,] q3, lo, hi, n_below, n_above)`` from
    already fitted fence rows: one counting scan, with the fitted values
    carried as literals."""
    counts = fence_counts(df, {r["column_name"]: (r["lo"], r["hi"]) for r in fence_rows})
    keys = [k for k in ("q1", "median", "q3", "lo", "hi") if fence_rows and k in fence_rows[0].asDict()]
    fitted = F.array(
        *[
            F.struct(
                F.lit(r["column_name"]).alias("column_name"),
                *[F.lit(r[k]).cast("double").alias(k) for k in keys],
            )
            for r in fence_rows
        ]
    )
    with_fitted = counts.withColumn("_fitted", F.filter(fitted, lambda x: x["column_name"] == F.col("column_name"))[0])
    return with_fitted.select(
        "column_name",
        *[F.col("_fitted")[k].alias(k) for k in keys],
        "n_below",
        "n_above",
    )


def fence_counts(df: DataFrame, fences: Fences) -> DataFrame:
    """``(column_name, n_below, n_above)``: rows strictly outside each fence pair."""
    aggs = []
    for name, (lo, hi) in fences.items():
        aggs.append(F.count_if(F.col(name) < F.lit(lo)).alias(f"{name}__below"))
        aggs.append(F.count_if(F.col(name) > F.lit(hi)).alias(f"{name}__above"))
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__below").alias("n_below"),
                F.col(f"{name}__above").alias("n_above"),
            )
            for name in fences
        ]
    )
    return row.select(F.inline(entries))
