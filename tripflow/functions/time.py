"""Trip durations, calendar parts and cyclical encodings of trip times.

All inputs are zone-less wall-clock timestamps (``TIMESTAMP_NTZ``), so none of
these expressions depends on the session time zone or on daylight saving.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DROPOFF, PICKUP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_seconds(ts: Column) -> Column:
    """Seconds since 1970, cut down also for earlier times."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)
    return (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)


def duration_minutes(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Minutes between two times, each first cut down to whole seconds.

    00:00:00.9 to 00:00:01.1 lasts one second.  May be zero or negative.
    """
    return (_whole_seconds(_col(dropoff)) - _whole_seconds(_col(pickup))) / F.lit(60.0)


def duration_precise(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Minutes between two times to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))
    return micros.cast("double") / F.lit(60_000_000.0)


def hour_of(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def dayofweek_sunday_first(ts: str | Column) -> Column:
    """Day of week with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_col(ts))


def isodow(ts: str | Column) -> Column:
    """ISO day of week with Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(ts)) + F.lit(1)


def month_of(ts: str | Column) -> Column:
    return F.month(_col(ts))


def calendar_parts(prefix: str, ts: str | Column, *, iso: bool = False) -> dict[str, Column]:
    """Hour, day of week and month of one trip end, named ``<prefix>_<part>``.

    The Sunday-first numbering is the one silver stores; ``iso=True`` adds the
    Monday-first numbering under ``<prefix>_isodow``.
    """
    parts = {
        f"{prefix}_hour": hour_of(ts),
        f"{prefix}_dayofweek": dayofweek_sunday_first(ts),
    }
    if iso:
        parts[f"{prefix}_isodow"] = isodow(ts)
    parts[f"{prefix}_month"] = month_of(ts)
    return parts


_HOUR_STEP = 2 * math.pi / 24
_DAY_STEP = 2 * math.pi / 7
_MONTH_STEP = 2 * math.pi / 12


def cyclical_parts(prefix: str, ts: str | Column) -> dict[str, Column]:
    """Sine and cosine of hour, ISO weekday and month of one trip end.

    The angles are 2π·h/24, 2π·(d − 1)/7 with d the ISO weekday taken from the
    timestamp, and 2π·(m − 1)/12.
    """
    a_h = hour_of(ts).cast("double") * F.lit(_HOUR_STEP)
    a_d = F.weekday(_col(ts)).cast("double") * F.lit(_DAY_STEP)
    a_m = (month_of(ts) - 1).cast("double") * F.lit(_MONTH_STEP)
    return {
        f"{prefix}_hour_sin": F.sin(a_h),
        f"{prefix}_hour_cos": F.cos(a_h),
        f"{prefix}_day_sin": F.sin(a_d),
        f"{prefix}_day_cos": F.cos(a_d),
        f"{prefix}_month_sin": F.sin(a_m),
        f"{prefix}_month_cos": F.cos(a_m),
    }


def cyclical_sql(prefix: str, ts: str) -> list[str]:
    """The same encodings as SQL text, for feature stages saved with a model.

    The step constants are written as double literals so that the values equal
    those of :func:`cyclical_parts` bit for bit.
    """
    a_h = f"(CAST(hour({ts}) AS DOUBLE) * {_HOUR_STEP!r}D)"
    a_d = f"(CAST(weekday({ts}) AS DOUBLE) * {_DAY_STEP!r}D)"
    a_m = f"(CAST(month({ts}) - 1 AS DOUBLE) * {_MONTH_STEP!r}D)"
    return [
        f"sin({a_h}) AS {prefix}_hour_sin",
        f"cos({a_h}) AS {prefix}_hour_cos",
        f"sin({a_d}) AS {prefix}_day_sin",
        f"cos({a_d}) AS {prefix}_day_cos",
        f"sin({a_m}) AS {prefix}_month_sin",
        f"cos({a_m}) AS {prefix}_month_cos",
    ]
