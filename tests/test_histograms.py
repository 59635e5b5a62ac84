"""Histograms: slot rules, edges, dense output, merging and partition independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from diffract.functions.binning import Axis, rate_axis
from diffract.operators.histograms import (
    Series,
    fill,
    fill_by,
    fill_set,
    histogram,
    histogram_2d,
    histogram_auto,
    merge_histograms,
)


def as_dict(df, count="entries"):
    return {r.bin: r[count] for r in df.collect()}


def test_time_edges(spark):
    df = spark.createDataFrame([(20899,), (20900,), (31500,), (31501,)], "t long")
    h = as_dict(fill(df, F.col("t"), rate_axis(20900, 31500)))
    assert h[-1] == 1 and h[0] == 1 and h[10600] == 1 and h[10601] == 1
    assert len(h) == 10604 and sum(h.values()) == 4


def test_fixed_bins_slot_rules(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (-1.0,), (float("nan"),), (None,)], "v double")
    hist = histogram(df, F.col("v"), 5, 0.0, 10.0)
    rows = {r.bin: r for r in hist.collect()}
    assert rows[0].entries == 1 and rows[1].entries == 1
    assert rows[5].slot == "overflow" and rows[5].entries == 1
    assert rows[-1].slot == "underflow" and rows[-1].entries == 1
    assert rows[6].slot == "missing" and rows[6].entries == 2
    assert rows[5].low is None and rows[6].high is None
    assert rows[1].low == 2.0 and rows[1].high == 4.0


def test_empty_input_has_every_slot(spark):
    df = spark.createDataFrame([], "v double")
    h = as_dict(histogram(df, F.col("v"), 5, 0.0, 10.0))
    assert h == {b: 0 for b in range(-1, 7)}


def test_selection_counts_and_null_selection(spark):
    df = spark.createDataFrame([(1.0, True), (1.0, False), (1.0, None)], "v double, s boolean")
    h = fill(df, F.col("v"), Axis(2, 0.0, 2.0), {"all": None, "sel": F.col("s")})
    row = [r for r in h.collect() if r.bin == 1][0]
    assert row.all == 3 and row.sel == 1


def test_bad_axes_are_rejected():
    with pytest.raises(ValueError):
        Axis(0, 0.0, 1.0)
    with pytest.raises(ValueError):
        Axis(3, 1.0, 1.0)


def test_automatic_range(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    rows = sorted(histogram_auto(df, F.col("v"), 2).collect())
    assert [(r.low, r.high, r.entries) for r in rows] == [(0.0, 2.0, 2), (2.0, 4.0, 3)]


def test_automatic_range_constant_and_empty(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = histogram_auto(df, F.col("v"), 3).collect()
    assert [(r.bin, r.low, r.high, r.entries) for r in rows] == [(0, 2.0, 2.0, 2)]
    assert histogram_auto(spark.createDataFrame([], "v double"), F.col("v"), 3).count() == 0


def test_merging_split_inputs_equals_whole(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97 / 10.0).alias("v"))
    axis = Axis(20, 0.0, 10.0)
    whole = as_dict(fill(df, F.col("v"), axis))
    parts = [fill(df.where(F.col("v") < 5), F.col("v"), axis), fill(df.where(F.col("v") >= 5), F.col("v"), axis)]
    assert as_dict(merge_histograms(*parts)) == whole


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 7919) % 1000 / 100.0).alias("v"))
    axis = Axis(25, 0.0, 10.0)
    assert as_dict(fill(df.repartition(1), F.col("v"), axis)) == as_dict(fill(df.repartition(13), F.col("v"), axis))


def test_per_group_histograms_are_dense_and_add_up(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 1.5), (None, 0.5), (2, 9.0)], "g int, v double")
    h = fill_by(df, ["g"], F.col("v"), Axis(2, 0.0, 2.0))
    assert h.count() == 3 * 5
    total = {r.bin: r.n for r in h.groupBy("bin").agg(F.sum("entries").alias("n")).collect()}
    assert total == as_dict(fill(df, F.col("v"), Axis(2, 0.0, 2.0)))


def test_fill_set_with_different_axes(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    h = fill_set(
        df, ["label"], [Series(("a",), F.col("v"), Axis(2, 0.0, 2.0)), Series(("b",), F.col("v"), Axis(4, 0.0, 4.0))]
    )
    rows = {(r.label, r.bin): r for r in h.collect()}
    assert len(rows) == 5 + 7
    assert rows[("a", 1)].entries == 1 and rows[("a", 2)].slot == "overflow" and rows[("a", 2)].entries == 1
    assert rows[("b", 3)].entries == 1 and rows[("b", 3)].high == 4.0


def test_two_dimensional_cells(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.5, 0.5), (1.5, 0.5), (5.0, 0.5), (None, 0.5)], "x double, y double")
    got = {(r.ix, r.iy): r.entries for r in histogram_2d(df, F.col("x"), F.col("y"), Axis(2, 0, 2), Axis(2, 0, 2)).collect()}
    assert got == {(0, 0): 2, (1, 0): 1}


def test_shifted_axis_width_is_not_whole(spark):
    axis = Axis(10601, 19899.5, 32500.5)
    assert not math.isclose(axis.width, round(axis.width))


def test_sql_slot_expression_equals_column_expression(spark):
    values = [(v,) for v in (-1e9, -10.0, -0.0, 0.0, 1e-12, 2.5, 9.999999999, 10.0, 1e9, float("nan"), None)]
    df = spark.createDataFrame(values, "v double")
    axis = Axis(7, -3.3, 10.0)
    rows = df.select(axis.bin_of(F.col("v")).alias("a"), F.expr(axis.bin_sql("v")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_overlay_long_and_wide(spark):
    from diffract.operators.histograms import overlay_histograms

    df = spark.createDataFrame([(0.5, True), (1.5, False), (1.5, True)], "v double, s boolean")
    axis = Axis(2, 0.0, 2.0)
    hists = {"all": fill(df, F.col("v"), axis), "sel": fill(df, F.col("v"), axis, {"entries": F.col("s")})}
    assert overlay_histograms(hists).count() == 2 * 5
    wide = {r.bin: (r["all"], r["sel"]) for r in overlay_histograms(hists, wide=True).collect()}
    assert wide[0] == (1, 1) and wide[1] == (2, 1) and wide[-1] == (0, 0) and len(wide) == 5


def test_sql_edges_equal_column_edges(spark):
    axis = Axis(10601, 19899.5, 32500.5)
    df = spark.range(-1, 10603).select(F.col("id").alias("bin"))
    rows = df.select(
        (F.expr(axis.edge_sql()).eqNullSafe(axis.low_of(F.col("bin")))).alias("lo"),
        (F.expr(axis.edge_sql(upper=True)).eqNullSafe(axis.high_of(F.col("bin")))).alias("hi"),
        (F.expr(axis.slot_sql()) == axis.slot_of(F.col("bin"))).alias("slot"),
    )
    assert rows.where(~(F.col("lo") & F.col("hi") & F.col("slot"))).count() == 0
