"""Cuts: boundary, NaN and NULL, and the relation between cuts 1 and 2."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diffract.config import STANDARD_CUTS, Cut
from diffract.operators.cuts import flag_cuts, filter_cuts, named_quantity, passes


@pytest.fixture
def values(spark):
    return spark.createDataFrame(
        [(1, 1.0), (2, -1.0), (3, 1.0001), (4, float("nan")), (5, None), (6, 0.0)], "id int, qa double"
    ).withColumn("qb", F.lit(0.0))


def test_boundary_is_included(values):
    cut = Cut(9, "qa", "qb", 1.0, 0.0, 0.0, 0.25)
    got = {r.id: r.cut9 for r in flag_cuts(values, [cut], n_sigma=4.0).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True}


def test_flags_are_never_null(values):
    cut = Cut(9, "qa", "qb", 1.0, 0.0, 0.0, 0.25)
    assert flag_cuts(values, [cut]).where(F.col("cut9").isNull()).count() == 0


def test_filter_keeps_passing_rows(values):
    cut = Cut(9, "qa", "qb", 1.0, 0.0, 0.0, 0.25)
    assert sorted(r.id for r in filter_cuts(values, [cut]).collect()) == [1, 2, 6]


def test_cut2_implies_cut1(spark):
    rows = [(float(i) * 1e-6, 0.0) for i in range(-60, 61)]
    df = spark.createDataFrame(rows, "left_th_x double, right_th_x double").withColumns(
        {"double_th_x": F.lit(0.0), "right_vtx_x": F.lit(0.0), "left_vtx_y": F.lit(0.0)}
    )
    flagged = flag_cuts(df, STANDARD_CUTS)
    assert flagged.where(F.col("cut2") & ~F.col("cut1")).count() == 0
    assert flagged.where(F.col("cut1") & ~F.col("cut2")).count() > 0


def test_residual_uses_the_written_quantities(spark):
    df = spark.createDataFrame([(2e-5, 1e-5)], "left_th_x double, right_th_x double").withColumns(
        {"double_th_x": F.lit(1e-5), "right_vtx_x": F.lit(0.5), "left_vtx_y": F.lit(0.25)}
    )
    r = flag_cuts(df, STANDARD_CUTS).first()
    assert r.r1 == pytest.approx(-1e-5 + 2e-5 + 5e-7)
    assert r.r7 == pytest.approx(-181 * 1e-5 + (0.5 - 0.25))


def test_named_quantity_rejects_unknown_names(spark):
    df = spark.createDataFrame([("left.th_z", 1.0)], "q string, left_th_x double")
    with pytest.raises(Exception, match="unknown cut quantity"):
        df.select(named_quantity(F.col("q"))).collect()


def test_passes_with_column_width(spark):
    df = spark.createDataFrame([(0.5, 0.1), (0.5, 0.2)], "r double, si double")
    assert [r.p for r in df.select(passes(F.col("r"), F.col("si"), 4.0).alias("p")).collect()] == [False, True]


def test_sql_and_column_forms_agree(spark):
    from diffract.operators.cuts import residual

    rows = [(a * 1e-6, b * 1e-6, c * 1e-3, d * 1e-3, e * 1e-6) for a, b, c, d, e in
            [(1, 2, 3, 4, 5), (-40, 1, 0, 0, 0), (0, 0, 0, 0, 0), (float("nan"), 1, 1, 1, 1)]]
    df = spark.createDataFrame(rows, "left_th_x double, right_th_x double, right_vtx_x double, left_vtx_y double, "
                               "double_th_x double")
    df = df.union(spark.createDataFrame([(None, 1.0, 1.0, 1.0, 1.0)], df.schema))
    flagged = flag_cuts(df, STANDARD_CUTS)
    check = flagged.select(
        *[(F.col(f"r{c.cut_id}").eqNullSafe(residual(c))).alias(f"same_r{c.cut_id}") for c in STANDARD_CUTS],
        *[(F.col(f"cut{c.cut_id}") == passes(residual(c), c.si)).alias(f"same_p{c.cut_id}") for c in STANDARD_CUTS],
    ).collect()
    for r in check:
        assert all(v in (True,) or v is None for v in r)
        assert all(r[f"same_p{c.cut_id}"] for c in STANDARD_CUTS)


def test_named_quantity_sql_form(spark):
    from diffract.operators.cuts import named_quantity_sql

    cols = "right_th_x double, left_th_x double, right_th_y double, left_th_y double, double_th_x double, " \
        "right_vtx_x double, left_vtx_x double"
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0, 0.5, 0.25)], cols)
    for name, want in (("right.vtx_x - left.vtx_x", 0.25), ("left.th_y", 4.0), ("double.th_x", 5.0)):
        got = df.withColumn("q", F.lit(name)).select(F.expr(named_quantity_sql("q")).alias("v")).first().v
        assert got == want
    with pytest.raises(Exception, match="unknown cut quantity"):
        df.withColumn("q", F.lit("left.th_z")).select(F.expr(named_quantity_sql("q"))).collect()
