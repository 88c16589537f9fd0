"""How slow traffic was just before a trip began, from trips finished by then."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import DROPOFF, LABEL, PICKUP

# Clock hours that stay together. Longer spans copy fewer trips, but a task holds a whole span.
SPAN_HOURS = 2

# Trips, on average, whose spans go to one task. It holds one of these spans at a time.
TASK_TRIPS = 150_000

# What a trip is in a clock hour.
BEGINS, ENDS, ENDED_BEFORE = 0, 1, 2


def _span(ts: str, hours_later: int = 0) -> Column:
    """Number, since 1970, of the span that holds the clock hour of ``ts`` or a later one."""
    hour = F.unix_date(F.col(ts).cast("date")) * 24 + F.hour(ts) + hours_later
    return F.floor(hour / SPAN_HOURS).cast("int")


def with_recent_traffic(trips: DataFrame) -> DataFrame:
    """Adds ``zone_trips``, ``zone_pace``, ``city_trips`` and ``city_pace`` to valid trips.

    A pace is the minutes for each mile of the trips that ended in the hour before
    the pickup, in the pickup zone or anywhere. Without such trips it is NULL.

    Such an hour is the end of one clock hour and the start of the next. So a finished
    trip counts in the clock hour of its drop-off and in the next one, where pickups
    meet it in two running sums, one from either side. The trips are shuffled once, by
    spans of clock hours. One that begins and counts in a single span is sent only once.
    """
    needed = [PICKUP, DROPOFF, "PULocationID", LABEL, "trip_distance"]
    spans = F.explode(F.array_distinct(F.array(_span(PICKUP), _span(DROPOFF), _span(DROPOFF, 1)))).alias("_span")
    # Where a trip only counts as finished, it carries only what that takes.
    carried = [F.col(c) if c in needed else F.when(F.col("_span") == _span(PICKUP), F.col(c)).alias(c) for c in trips.columns]
    tasks = 1 + trips.count() // TASK_TRIPS
    dealt = trips.select("*", spans).select(*carried, "_span").repartitionById(tasks, "_span")
    schema = T.StructType(list(trips.schema.fields))
    for area in ("zone", "city"):
        schema = schema.add(f"{area}_trips", "long").add(f"{area}_pace", "double")

    def add_up(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Running sums within each place, written over ``values``."""
        for part in np.split(values, np.flatnonzero(np.diff(places)) + 1):
            part.cumsum(axis=0, out=part)
        return values

    def hour_with_traffic(rows: pa.Table, hour: np.datetime64) -> pa.Table:
        begins, ends, ended_before = (
            np.flatnonzero(rows[ts].to_numpy().astype("datetime64[h]") == at)
            for ts, at in ((PICKUP, hour), (DROPOFF, hour), (DROPOFF, hour - 1))
        )
        points = np.concatenate([begins, ends, ended_before])
        role = np.repeat([BEGINS, ENDS, ENDED_BEFORE], [len(begins), len(ends), len(ended_before)])
        at = np.where(role == BEGINS, rows[PICKUP].to_numpy()[points], rows[DROPOFF].to_numpy()[points])
        at[role == ENDED_BEFORE] += np.timedelta64(1, "h")
        zones = rows["PULocationID"].to_numpy()[points]
        values = np.column_stack([np.ones(len(at)), *(rows[c].to_numpy()[points] for c in (LABEL, "trip_distance"))])
        found = rows.take(pa.array(begins)).drop_columns(["_span"])
        for area, places in (("zone", zones), ("city", np.zeros_like(zones))):
            # At equal times pickups come first: a trip that ends then is not yet
            # finished, and one that ended exactly an hour before still counts.
            order = np.lexsort((role, at, places))
            sums = np.zeros_like(values)
            for counted, way in ((ENDS, order), (ENDED_BEFORE, order[::-1])):
                sums[way] += add_up(np.where(role[way, None] == counted, values[way], 0.0), places[way])
            n, minutes, miles = sums[role == BEGINS].T
            pace = np.divide(minutes, miles, out=np.zeros_like(miles), where=n > 0)
            found = found.append_column(f"{area}_trips", pa.array(n.astype(np.int64)))
            found = found.append_column(f"{area}_pace", pa.array(pace, mask=n == 0))
        return found

    def with_traffic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        first = np.datetime64(rows["_span"][0].as_py() * SPAN_HOURS, "h")
        for k in range(SPAN_HOURS):
            yield from hour_with_traffic(rows, first + k).to_batches()

    return dealt.groupBy("_span").applyInArrow(with_traffic, schema)
