import math

import pytest

from .compare import assert_same_rows


def test_rows_match_in_any_order_and_within_rounding():
    assert_same_rows([(2, math.nan), (1, 18.298437500000002)], [(1, 18.2984375), (2, math.nan)])
    assert_same_rows([(None, (1.5, "a"))], [(None, (1.5, "a"))])


@pytest.mark.parametrize("other", [[(1, 18.2985)], [(1, None)], [(2, 18.2984)], [(1, 18.2984)] * 2, []])
def test_real_differences_fail(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 18.2984)], other)
