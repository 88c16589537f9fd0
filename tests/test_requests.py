import datetime as dt
import json

from pyspark.sql import functions as F

from tripflow.operators.requests import (
    accepted_requests,
    parse_requests,
    rejected_requests,
    serving_features,
    validation_summary,
)
from tripflow.schema import REQUEST_SCHEMA

RECEIVED = dt.datetime(2025, 1, 2, 12, 0, 0)

# Request bodies below are made up for the test.
GOOD = {
    "VendorID": 2,
    "tpep_pickup_datetime": "2025-01-01T08:00:00",
    "tpep_dropoff_datetime": "2025-01-01T08:12:30",
    "passenger_count": 1,
    "trip_distance": 1.8,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 45,
    "DOLocationID": 175,
    "payment_type": 1,
    "fare_amount": 18.39,
    "extra": 2.5,
    "mta_tax": 0.5,
    "tip_amount": 3.19,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 28.83,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}


def body(**changes):
    doc = {**GOOD, **changes}
    return json.dumps({k: v for k, v in doc.items() if v is not ...})


CASES = {
    1: (body(), True),
    2: (body(client_note="x" * 5000), True),
    3: (body(passenger_count="2"), True),
    4: (body(tpep_pickup_datetime="2025-01-01T08:00:00+02:00"), True),
    5: (body(trip_distance=-3.0), True),
    6: (body(VendorID=2.0), True),
    7: (body(tpep_pickup_datetime="2025-01-01 08:00:00.250000"), True),
    8: (body(store_and_fwd_flag="Ｎ"), True),
    9: (body(trip_distance="4.88"), True),
    20: (body(passenger_count="two"), False),
    21: (body(passenger_count=2.5), False),
    22: (body(passenger_count="2.5"), False),
    23: (body(RatecodeID=...), False),
    24: (body(tip_amount=None), False),
    25: (body()[:120], False),
    26: ("", False),
    27: ("null", False),
    28: ("[]", False),
    29: ("{}", False),
    30: ("<html><body>502 Bad Gateway</body></html>", False),
    31: (None, False),
    32: (body(store_and_fwd_flag=1), False),
    33: (body(tpep_dropoff_datetime=1735718400), False),
    34: (body(VendorID=True), False),
}


def requests_frame(spark, extra=()):
    rows = [(rid, RECEIVED, text) for rid, (text, _) in CASES.items()] + list(extra)
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_acceptance_rules(spark):
    parsed = parse_requests(requests_frame(spark))
    got = {r.request_id: r.accepted for r in parsed.collect()}
    assert got == {rid: ok for rid, (_, ok) in CASES.items()}


def test_typed_values_of_accepted_requests(spark):
    rows = {r.request_id: r for r in accepted_requests(parse_requests(requests_frame(spark))).collect()}
    assert rows[3].passenger_count == 2
    assert rows[4].tpep_pickup_datetime == dt.datetime(2025, 1, 1, 8, 0, 0)
    assert rows[6].VendorID == 2
    assert rows[7].tpep_pickup_datetime == dt.datetime(2025, 1, 1, 8, 0, 0, 250000)
    assert rows[8].store_and_fwd_flag == "Ｎ"
    assert rows[9].trip_distance == 4.88
    assert rows[5].trip_distance == -3.0


def test_rejected_keep_raw_body_and_partition_the_ids(spark):
    parsed = parse_requests(requests_frame(spark))
    rejected = {r.request_id: r.body for r in rejected_requests(parsed).collect()}
    accepted = {r.request_id for r in accepted_requests(parsed).collect()}
    assert rejected[31] is None and rejected[26] == ""
    assert rejected[25] == CASES[25][0]
    assert accepted.isdisjoint(rejected) and accepted | set(rejected) == set(CASES)


def test_copies_collapse_and_summary_laws(spark):
    copies = [(1, RECEIVED, CASES[1][0]), (1, RECEIVED, CASES[1][0]), (20, RECEIVED, CASES[20][0])]
    df = requests_frame(spark, copies)
    s = validation_summary(df).first()
    assert s.n_deliveries == len(CASES) + 3
    assert s.n_requests == len(CASES)
    assert s.n_accepted + s.n_rejected == s.n_requests
    assert s.n_accepted == sum(ok for _, ok in CASES.values())
    assert parse_requests(df).count() == len(CASES)


def test_serving_features_width_and_values(spark):
    feats = serving_features(accepted_requests(parse_requests(requests_frame(spark))))
    assert len(feats.columns) == 23
    r = feats.where(F.col("request_id") == 1).first()
    assert r.VendorID == 2.0 and r.pickup_hour_cos < 0.0


def test_text_after_the_object_rejects_and_repeated_unknown_fields_do_not(spark):
    # Bodies made up for the test.
    rows = [(1, '{"a": 1} garbage'), (2, '{"a": 1}{"a": 2}'), (3, '{"a": 1}}'), (4, '{"a": 1}'), (5, '{"x": 1, "x": 2}'),
            (6, '{"a": 1}, {"a": 2}'), (7, "{}"), (8, "1], [2")]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame(rows, "id int, body string")
    from tripflow.functions.requests import is_single_value

    kept = {r.id for r in df.where(is_single_value("body")).collect()}
    assert kept == {4, 5, 7}
