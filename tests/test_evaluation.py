import datetime as dt
import math
import random

import pytest
from tripflow.operators.drift import drift_of_counts, paired_counts

from .compare import data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def brute_drift(feed, base, continuous):
    feed, base = ([v for v in side if v is not None and not math.isnan(v)] for side in (feed, base))
    if not feed or not base:
        return len(feed), 0, None
    outside = sum(v < min(base) or v > max(base) for v in feed)
    values = set(feed) | set(base)
    if continuous:
        gaps = [abs(sum(v <= x for v in feed) / len(feed) - sum(v <= x for v in base) / len(base)) for x in values]
        return len(feed), outside, max(gaps)
    return len(feed), outside, sum(abs(feed.count(x) / len(feed) - base.count(x) / len(base)) for x in values) / 2


@pytest.mark.parametrize("ranked_values", [3, 40, 1_000_000])
def test_drift_equals_brute_force_with_null_and_nan(spark, ranked_values):
    draw = random.Random(ranked_values)
    odd = [None, math.nan, -5.0, 1e6]
    feed = [(draw.choice([draw.gauss(3, 2), draw.gauss(3, 2), *odd]), draw.choice([0.0, 1.0, 2.0, 24.0, None]), 1.0) for _ in range(400)]
    base = [(draw.gauss(2, 1), float(draw.randint(0, 5)), None) for _ in range(300)]
    schema = "a double, b double, c double"
    counts = paired_counts(spark.createDataFrame(feed, schema), spark.createDataFrame(base, schema), ["a", "b", "c"])
    got = {r.feature: tuple(r[1:]) for r in drift_of_counts(counts, ["a"], ["b", "c"], ranked_values=ranked_values).collect()}
    for k, name in enumerate("abc"):
        expected = brute_drift([r[k] for r in feed], [r[k] for r in base], name == "a")
        assert got[name] == pytest.approx(expected, abs=1e-12)


def test_equal_distributions_have_no_drift(spark):
    rows = spark.createDataFrame([(float(k % 7),) for k in range(70)], "a double")
    assert drift_of_counts(paired_counts(rows, rows, ["a"]), ["a"], []).first().drift == 0
