"""Table profiles: shape, missing values, column summaries, distinct counts,
correlations and a fixed-order preview.

Each profile is a single aggregate over the table — one scan with partial
aggregation in every task — whose one-row result is turned into long form.
Profiles of the same table can share that scan: see :class:`Profile`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cleaning import is_complete, is_valid_trip, with_duration


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def _q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_rows(row: DataFrame, entries: list[dict[str, str]]) -> DataFrame:
    """One row for each entry, which gives the SQL text of every field."""
    structs = [f"named_struct({', '.join(f'{sql_text(k)}, {v}' for k, v in e.items())})" for e in entries]
    return row.selectExpr(f"inline(array({', '.join(structs)}))")


@dataclass(frozen=True)
class Profile:
    """What to aggregate over a whole table, and the rows to make of it.

    ``aggregates`` holds an aggregate for each name; ``entries`` the fields of
    each result row, as SQL text that refers to those names. The names differ
    between profiles, so the aggregates of several can be computed together.
    """

    aggregates: dict[str, Column]
    entries: list[dict[str, str]]

    def of(self, df: DataFrame) -> DataFrame:
        return struct_rows(aggregated(df, [self]), self.entries)


def aggregated(df: DataFrame, profiles: list[Profile]) -> DataFrame:
    """One row with the aggregates of all ``profiles``, from one scan."""
    return df.agg(*[a.alias(name) for p in profiles for name, a in p.aggregates.items()])


def shape_profile(trips: DataFrame) -> Profile:
    """For ``trips`` with their duration added."""
    n_cols = len(trips.columns)
    complete = is_complete(trips)
    return Profile(
        {
            "rows_raw": F.count("*"),
            "rows_complete": F.count_if(complete),
            "rows_valid": F.count_if(complete & is_valid_trip()),
        },
        [
            {"stage": sql_text(stage), "n_rows": f"rows_{stage}", "n_cols": str(n)}
            for stage, n in (("raw", n_cols), ("complete", n_cols), ("valid", n_cols + 1))
        ],
    )


def table_shape(trips: DataFrame) -> DataFrame:
    """``(stage, n_rows, n_cols)`` for raw, complete and valid trips, in one scan.

    ``complete`` rows have no NULL or NaN in any column; ``valid`` rows are
    complete trips that also pass the distance, duration and passenger test,
    and carry the added duration column.
    """
    return shape_profile(trips).of(with_duration(trips))


def null_profile(df: DataFrame) -> Profile:
    return Profile(
        {f"null{i}": F.expr(f"count_if({_q(c)} IS NULL)") for i, c in enumerate(df.columns)},
        [{"column_name": sql_text(c), "n_null": f"null{i}"} for i, c in enumerate(df.columns)],
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_null)`` per column; NaN and empty strings are values."""
    return null_profile(df).of(df)


def null_nan_audit(df: DataFrame) -> DataFrame:
    """``(column_name, n_null, n_nan)`` per column; ``n_nan`` is 0 for non-floating columns."""
    aggs = []
    entries = []
    for i, c in enumerate(df.columns):
        aggs.append(f"count_if({_q(c)} IS NULL) AS n{i}")
        nan = f"count_if(isnan({_q(c)}))" if _is_floating(df, c) else "CAST(0 AS BIGINT)"
        aggs.append(f"{nan} AS x{i}")
        entries.append(f"named_struct('column_name', {sql_text(c)}, 'n_null', n{i}, 'n_nan', x{i})")
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(entries)}))")


# Columns summarised per aggregate: each numeric column needs eight buffer
# fields, and an aggregate with more than spark.sql.codegen.maxFields (100)
# fields loses whole-stage code generation.
SUMMARY_GROUP = 12


def column_summary(df: DataFrame) -> DataFrame:
    """Non-null count, mean, sample standard deviation, minimum and maximum.

    Timestamp columns are skipped.  Numeric columns get ``mean``, ``stddev``,
    ``min_value`` and ``max_value``, where NaN sorts above every number and
    turns mean and deviation into NaN; string columns get ``min_text`` and
    ``max_text`` in binary order instead.

    The columns are summarised in groups of :data:`SUMMARY_GROUP`, one
    aggregate each, so every aggregate stays code-generated; each group's
    scan reads only its own columns, so the groups together read each column
    once.
    """
    times = (T.TimestampType, T.TimestampNTZType, T.DateType)
    cols = [c for c in df.columns if not isinstance(df.schema[c].dataType, times)]
    groups = [cols[i : i + SUMMARY_GROUP] for i in range(0, len(cols), SUMMARY_GROUP)]
    return reduce(DataFrame.unionByName, [summary_profile(df, group).of(df) for group in groups])


def summary_profile(df: DataFrame, columns: list[str]) -> Profile:
    aggregates, entries = {}, []
    for i, c in enumerate(columns):
        numeric = _is_numeric(df, c)
        x = f"CAST({_q(c)} AS {'DOUBLE' if numeric else 'STRING'})"
        calls = {"count": f"count({_q(c)})", "lo": f"min({x})", "hi": f"max({x})"}
        if numeric:
            calls |= {"mean": f"avg({x})", "stddev": f"stddev_samp({x})"}
        aggregates |= {f"{name}{i}": F.expr(call) for name, call in calls.items()}
        number = {"mean": f"mean{i}", "stddev": f"stddev{i}", "min_value": f"lo{i}", "max_value": f"hi{i}"}
        text = {"min_text": f"lo{i}", "max_text": f"hi{i}"}
        absent = dict.fromkeys(text, "CAST(NULL AS STRING)") if numeric else dict.fromkeys(number, "CAST(NULL AS DOUBLE)")
        fields = number | absent if numeric else absent | text
        entries.append({"column_name": sql_text(c), "n_non_null": f"count{i}"} | fields)
    return Profile(aggregates, entries)


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """``n_distinct``: distinct values of one column, NULL counted as a value.

    Grouping keys are normalised by Spark, so all NaNs form one group and
    ``-0.0`` joins ``0.0``.  The group-by combines map-side, so only distinct
    values cross the shuffle.
    """
    return df.select(column).distinct().agg(F.count("*").alias("n_distinct"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(col_a, col_b, corr)``: Pearson correlation for every ordered pair.

    Rows with NULL or NaN in any of the columns are left out of every pair.
    Two passes of plain sums, both fully map-side combined: the first gives
    the row count, means and ranges, the second the centred, range-scaled
    cross-products Σ(a − ā)(b − b̄) of each unordered pair — the numerically stable
    two-pass form, cheaper than one covariance aggregate per pair.  The matrix
    is mirrored from the unordered pairs, so it is exactly symmetric.  The
    diagonal is 1.0; an off-diagonal entry is NULL when either column is
    constant (minimum equals maximum) or fewer than two rows remain.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop(how="any")
    first = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    n = first["n"]
    means = [first[f"m{i}"] or 0.0 for i in range(len(columns))]
    # Each centred column is divided by its largest deviation from the mean:
    # the correlation does not change, and products of tiny or huge values
    # can no longer underflow to zero or overflow.
    scales = [
        max(first[f"hi{i}"] - means[i], means[i] - first[f"lo{i}"]) if n else 0.0
        for i in range(len(columns))
    ]
    constant = [not n or first[f"lo{i}"] == first[f"hi{i}"] or scales[i] == 0.0 for i in range(len(columns))]
    centred = rows.select(
        *[
            ((F.col(c) - F.lit(means[i])) / F.lit(scales[i] if scales[i] else 1.0)).alias(f"d{i}")
            for i, c in enumerate(columns)
        ]
    )
    # The 91 sums and 169 entries are written as SQL text: one expression list
    # per step instead of thousands of individually built Column objects.
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = centred.selectExpr(*[f"sum(d{i} * d{j}) AS s{i}_{j}" for i, j in pairs])
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                value = "CAST(1.0 AS DOUBLE)"
            elif n < 2 or constant[i] or constant[j]:
                value = "CAST(NULL AS DOUBLE)"
            else:
                lo, hi = min(i, j), max(i, j)
                value = f"try_divide(s{lo}_{hi}, sqrt(s{lo}_{lo} * s{hi}_{hi}))"
            entries.append(f"named_struct('col_a', '{a}', 'col_b', '{b}', 'corr', {value})")
    return sums.selectExpr(f"inline(array({', '.join(entries)}))")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order over every column.

    Ascending on all columns in schema order, NULL first; NaN sorts above
    every number and strings compare in binary order.  Spark plans this as a
    per-task top-n merged once, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
