"""How far the values of a feed have moved from those of a base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .quantiles import RANKED_VALUES, divide_values, value_counts


def paired_counts(feed: DataFrame, base: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n_feed, n_base)``: how often each value occurs on
    either side. NULL and NaN are left out."""
    zero = F.lit(0).cast("long")
    sides = value_counts(feed, columns).select("column_name", "value", F.col("n").alias("n_feed"), zero.alias("n_base"))
    sides = sides.unionByName(
        value_counts(base, columns).select("column_name", "value", zero.alias("n_feed"), F.col("n").alias("n_base"))
    )
    return sides.where(~F.isnan("value")).groupBy("column_name", "value").agg(
        F.sum("n_feed").alias("n_feed"), F.sum("n_base").alias("n_base")
    )


def _largest_gap(values: DataFrame, parts: int) -> DataFrame:
    """``(column_name, drift)``: the largest difference between the running shares
    of both sides.

    The values are divided into parts; the sums of the parts before it say where
    each part begins, so no task has to rank all values of a column.
    """
    divided = divide_values(values, ["column_name"], parts)
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = divided.groupBy("column_name", "part").agg(F.sum("n_feed").alias("f"), F.sum("n_base").alias("b")).select(
        "column_name",
        "part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_start") for c in ("f", "b")],
    )
    running = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    feed_share = (F.col("f_start") + F.sum("n_feed").over(running)) / F.col("feed_total")
    base_share = (F.col("b_start") + F.sum("n_base").over(running)) / F.col("base_total")
    gaps = divided.join(starts, ["column_name", "part"]).select("column_name", F.abs(feed_share - base_share).alias("gap"))
    return gaps.groupBy("column_name").agg(F.max("gap").alias("drift"))


def drift_of_counts(
    counts: DataFrame, continuous: list[str], categorical: list[str], *, ranked_values: int = RANKED_VALUES
) -> DataFrame:
    """``(feature, n_present, n_outside, drift)`` of the columns in ``counts``, as
    :func:`paired_counts` gives them; they are read several times.

    ``n_outside`` counts feed values below the smallest or above the largest base
    value. ``drift`` lies between 0 and 1: for continuous columns the largest gap
    between both cumulative distributions, for categorical ones half the sum of
    the differences between the shares of each value. It is NULL if a side has no
    values.
    """
    spark = counts.sparkSession
    in_base = F.when(F.col("n_base") > 0, F.col("value"))
    totals = counts.groupBy("column_name").agg(
        F.sum("n_feed").alias("feed_total"),
        F.sum("n_base").alias("base_total"),
        F.min(in_base).alias("lo"),
        F.max(in_base).alias("hi"),
        F.count(F.lit(1)).alias("n_values"),
    )
    rows = totals.collect()
    # One row for each column: the totals travel to the counts, not the reverse.
    totals = F.broadcast(spark.createDataFrame(rows, totals.schema))
    both = counts.join(totals, "column_name").where("feed_total > 0 AND base_total > 0")
    outside = both.groupBy("column_name").agg(
        F.sum(F.when((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.col("n_feed")).otherwise(0)).alias("n_outside")
    )
    difference = F.abs(F.col("n_feed") / F.col("feed_total") - F.col("n_base") / F.col("base_total"))
    parts = 1 + max((r["n_values"] for r in rows if r["column_name"] in continuous), default=0) // ranked_values
    drift = _largest_gap(both.where(F.col("column_name").isin(continuous)), parts).unionByName(
        both.where(F.col("column_name").isin(categorical)).groupBy("column_name").agg((F.sum(difference) / 2).alias("drift"))
    )
    names = spark.createDataFrame([(c,) for c in [*continuous, *categorical]], "column_name string")
    found = names.join(totals, "column_name", "left").join(outside, "column_name", "left").join(drift, "column_name", "left")
    return found.select(
        F.col("column_name").alias("feature"),
        F.coalesce("feed_total", F.lit(0)).alias("n_present"),
        F.coalesce("n_outside", F.lit(0)).alias("n_outside"),
        "drift",
    )
