"""Small hand-built trip frames for edge-case tests."""

from __future__ import annotations

import datetime as dt

from tripflow.schema import TRIP_COLUMNS, TRIP_SCHEMA

BASE_TRIP = {
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2025, 1, 6, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 1, 6, 8, 10, 0),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1,
    "fare_amount": 12.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 15.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}


def trip(**changes) -> tuple:
    row = {**BASE_TRIP, **changes}
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
