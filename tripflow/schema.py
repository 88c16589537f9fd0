"""Trip schema and the named column sets used across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fields of a yellow-taxi trip record, in the order of the TLC layout.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LABEL = "duration_minutes"

# Columns that the silver layer removes (besides the two timestamps).
SILVER_DROPPED = [
    "store_and_fwd_flag",
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "total_amount",
    "cbd_congestion_fee",
]

# Calendar parts kept in silver, drop-off first as the silver layout has them.
CALENDAR_PARTS = [
    "dropoff_hour",
    "dropoff_dayofweek",
    "dropoff_month",
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
]

# The 18 silver columns, in order.
SILVER_COLUMNS = [
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "Airport_fee",
    LABEL,
    *CALENDAR_PARTS,
]

# Columns whose outliers silver moves onto the IQR fences.
CAPPED_COLUMNS = [
    LABEL,
    "trip_distance",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# The ten trip columns shared by the training and serving feature sets.
BASE_FEATURES = [
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "DOLocationID",
    "payment_type",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# Training features of the gold model: the base ten and the calendar parts.
TRAINING_FEATURES = [*BASE_FEATURES, *CALENDAR_PARTS]

# Cyclical encodings fed to the serving model, pickup first, then drop-off.
CYCLICAL_FEATURES = [
    f"{end}_{part}_{fn}"
    for end in ("pickup", "dropoff")
    for part in ("hour", "day", "month")
    for fn in ("sin", "cos")
]
SERVING_FEATURES = [*BASE_FEATURES, *CYCLICAL_FEATURES]

# Fields known before a trip starts, as a pre-trip request carries them.
PRETRIP_FEATURES = [
    "trip_distance",
    "pickup_hour",
    "day_of_week",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
]

# Duration and the twelve numeric trip columns of the correlation profile.
CORRELATION_COLUMNS = [
    LABEL,
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Category columns whose mean duration the exploration profile compares.
CATEGORY_COLUMNS = ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

ETA_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("pickup_hour", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("PULocationID", T.IntegerType(), True),
        T.StructField("DOLocationID", T.IntegerType(), True),
    ]
)
