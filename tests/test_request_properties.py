"""Property test: the Spark request parser agrees with a plain-Python reading
of the acceptance rules on randomly generated request bodies."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripflow.operators.requests import parse_request_rows
from tripflow.schema import REQUEST_SCHEMA, TRIP_FIELDS

INT_RANGE = (-(2**31), 2**31 - 1)
INT_TEXT = re.compile(r"[+-]?[0-9]+(\.0*)?")
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME_TEXT = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
)


def expected_value(kind: str, v):
    """The typed value the rules give, or None when the value is refused."""
    if v is None or isinstance(v, bool):
        return None
    if kind == "integer":
        if isinstance(v, int):
            return v if INT_RANGE[0] <= v <= INT_RANGE[1] else None
        if isinstance(v, float):
            return int(v) if v.is_integer() and INT_RANGE[0] <= v <= INT_RANGE[1] else None
        if isinstance(v, str) and INT_TEXT.fullmatch(v.strip()):
            n = int(v.strip().split(".")[0])
            return n if INT_RANGE[0] <= n <= INT_RANGE[1] else None
        return None
    if kind == "double":
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and DECIMAL_TEXT.fullmatch(v.strip()):
            return float(v.strip())
        return None
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "timestamp_ntz":
        if not isinstance(v, str):
            return None
        m = TIME_TEXT.fullmatch(v)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        frac = (m.group(3) or ".")[1:]
        return base.replace(microsecond=int(frac[:6].ljust(6, "0")) if frac else 0)
    raise AssertionError(kind)


def expected_row(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for name, dtype in TRIP_FIELDS:
        value = expected_value(dtype.typeName(), doc.get(name))
        if value is None:
            return None
        out[name] = value
    return out


# Field values below are made up for the test, in encodings valid and not.
times = st.builds(
    lambda d, sep, frac, zone: d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + zone,
    st.datetimes(min_value=dt.datetime(2001, 1, 1), max_value=dt.datetime(2030, 12, 31)),
    st.sampled_from(["T", " "]),
    st.sampled_from(["", ".5", ".123456", ".250"]),
    st.sampled_from(["", "Z", "+02:00", "-0530"]),
)
odd_values = st.sampled_from(
    [None, True, "two", "", " ", "2.5", "1e3", "2025-02-30T08:00:00", "2025-01-01", [1], {"x": 1}]
)
ints = st.one_of(
    st.integers(-5, 300),
    st.integers(-5, 300).map(float),
    st.integers(-5, 300).map(str),
    st.integers(-5, 300).map(lambda n: f" {n}.0"),
    st.floats(-10, 10, allow_nan=False).filter(lambda x: not x.is_integer()),
    st.integers(2**31, 2**40),
    odd_values,
)
doubles = st.one_of(
    st.floats(-1000, 1000, allow_nan=False),
    st.integers(-50, 50),
    st.floats(0, 100, allow_nan=False).map(lambda x: f"{x:.2f}"),
    odd_values,
)
strings = st.one_of(st.sampled_from(["N", "Y", "n", " Y", "Ｎ", "no", ""]), st.integers(0, 1), odd_values)
stamps = st.one_of(times, times, odd_values, st.integers(1_700_000_000, 1_800_000_000))


def field_strategy(kind):
    return {"integer": ints, "double": doubles, "string": strings, "timestamp_ntz": stamps}[kind]


MISSING = object()
documents = st.fixed_dictionaries(
    {
        name: st.one_of(field_strategy(dtype.typeName()), st.just(MISSING))
        if i % 3 == 0
        else field_strategy(dtype.typeName())
        for i, (name, dtype) in enumerate(TRIP_FIELDS)
    }
)
bodies = st.one_of(
    documents.map(lambda d: json.dumps({k: v for k, v in d.items() if v is not MISSING})),
    documents.map(lambda d: json.dumps({k: v for k, v in d.items() if v is not MISSING})[:-7]),
    st.sampled_from([None, "", "null", "[]", "{}", "<html>error</html>"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies, min_size=1, max_size=40))
def test_parser_agrees_with_the_rules(spark, batch):
    received = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(i, received, b) for i, b in enumerate(batch)], REQUEST_SCHEMA)
    got = {r.request_id: r for r in parse_request_rows(df).collect()}
    for i, body in enumerate(batch):
        want = expected_row(body)
        row = got[i]
        assert row.accepted == (want is not None), body
        if want is not None:
            for name, value in want.items():
                assert row[name] == value, (name, body)
