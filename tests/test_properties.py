"""Property tests: slot numbers against a plain-Python statement of the rule."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from diffract.functions.binning import Axis


def python_slot(v, bins, low, high):
    if v is None or math.isnan(v):
        return bins + 1
    if v < low:
        return -1
    if v >= high:
        return bins
    return min(math.floor(bins * (v - low) / (high - low)), bins - 1)


values = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.floats(min_value=-20.0, max_value=20.0),
)


@settings(max_examples=25, deadline=None)
@given(
    bins=st.integers(min_value=1, max_value=500),
    low=st.floats(min_value=-10.0, max_value=10.0),
    span=st.floats(min_value=1e-3, max_value=50.0),
    xs=st.lists(values, min_size=1, max_size=40),
)
def test_slots_follow_the_rule(spark, bins, low, span, xs):
    high = low + span
    if not high > low:
        return
    axis = Axis(bins, low, high)
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = [r.b for r in df.select(F.expr(axis.bin_sql("v")).alias("b")).collect()]
    assert got == [python_slot(x, bins, low, high) for x in xs]
