"""Reconstruction: closure with known angles and vertices, special values, NULLs."""

from __future__ import annotations

import math

from support import event_row, events_frame, track
from diffract.config import DEFAULT_OPTICS, DIAGONALS
from diffract.operators.kinematics import determinants, reconstruct, single_arm
from diffract.operators.selection import distill


def hits(angle_x, vertex_x, angle_y, vertex_y):
    """Hit positions made by the default optics from given angles and vertices."""
    o = DEFAULT_OPTICS
    pots = {}
    for pot, unit, s in (
        (21, o.L_2_N, -1),
        (25, o.L_2_F, -1),
        (120, o.R_2_N, 1),
        (124, o.R_2_F, 1),
    ):
        pots[pot] = track(
            True,
            unit.v_x * vertex_x + s * unit.L_x * angle_x,
            unit.v_y * vertex_y + s * unit.L_y * angle_y,
        )
    pots[5] = track(True)
    pots[104] = track(True)
    return pots


def kin(spark, pots):
    return reconstruct(distill(events_frame(spark, [event_row(1, pots=pots)]))).first()


def test_default_determinants_are_consistent():
    o = DEFAULT_OPTICS
    left = determinants(o.L_2_N, o.L_2_F)[0]
    right = determinants(o.R_2_N, o.R_2_F)[0]
    # Both horizontal determinants of the default optics are about 5372 mm.
    assert abs(left + 5372) < 1 or abs(left - 5372) < 1
    assert abs(abs(right) - 5372) < 1


def test_horizontal_closure_both_arms(spark):
    r = kin(spark, hits(3e-5, 0.02, 0.0, 0.0))
    for arm in ("left", "right"):
        assert math.isclose(r[f"{arm}_th_x"], 3e-5, rel_tol=1e-9)
        assert math.isclose(r[f"{arm}_vtx_x"], 0.02, rel_tol=1e-9)


def test_vertical_closure(spark):
    r = kin(spark, hits(0.0, 0.0, 4e-5, 0.0))
    assert math.isclose(r.left_th_y, 4e-5, rel_tol=1e-9) and math.isclose(r.right_th_y, 4e-5, rel_tol=1e-9)
    r = kin(spark, hits(0.0, 0.0, 0.0, 0.05))
    assert math.isclose(r.double_vtx_y, 0.05, rel_tol=1e-6)


def test_polar_angle_and_momentum_transfer(spark):
    r = kin(spark, hits(3e-5, 0.0, 4e-5, 0.0))
    assert math.isclose(r.th, 5e-5, rel_tol=1e-9)
    assert math.isclose(r.t, 0.105625, rel_tol=1e-9)
    assert math.isclose(r.phi, math.atan2(4e-5, 3e-5), rel_tol=1e-9)


def test_all_hits_zero(spark):
    pots = {p: track(True, 0.0, 0.0) for p in DIAGONALS["d45b_56t"]}
    r = kin(spark, pots)
    assert r.th == 0 and r.t == 0 and r.double_vtx_x == 0 and r.double_vtx_y == 0


def test_null_coordinate_nulls_all_seventeen(spark):
    pots = hits(3e-5, 0.0, 0.0, 0.0)
    pots[124] = track(True, None, 1.0)
    r = kin(spark, pots)
    assert r.left_th_x is None and r.right_th_x is None and r.t is None and r.phi is None


def test_nan_propagates(spark):
    pots = hits(3e-5, 0.0, 0.0, 0.0)
    pots[21] = track(True, float("nan"), 0.0)
    r = kin(spark, pots)
    assert math.isnan(r.left_th_x) and math.isnan(r.t)


def test_single_arm_null_only_affects_that_arm(spark):
    pots = hits(3e-5, 0.0, 0.0, 0.0)
    pots[124] = track(True, None, 1.0)
    d = distill(events_frame(spark, [event_row(1, pots=pots)]))
    r = single_arm(single_arm(d, "L"), "R").first()
    assert math.isclose(r.left_th_x, 3e-5, rel_tol=1e-9) and r.right_th_x is None


def test_single_quantity_operators_agree_with_reconstruct(spark):
    from diffract.operators.kinematics import (
        arm_angle_x,
        arm_angle_y,
        arm_vertex_x,
        arm_vertex_y,
        combine_arms,
        momentum_transfer,
        polar_angles,
    )

    d = distill(events_frame(spark, [event_row(1, pots=hits(3e-5, 0.01, 4e-5, 0.02))]))
    built = d
    for arm in ("L", "R"):
        for op in (arm_angle_x, arm_angle_y, arm_vertex_x, arm_vertex_y):
            built = op(built, arm)
    built = momentum_transfer(polar_angles(combine_arms(built))).first()
    full = reconstruct(d).first()
    for name in ("left_th_x", "right_vtx_y", "double_th_y", "th", "phi", "t"):
        assert built[name] == full[name]


def test_all_zero_hits_pass_the_standard_cuts(spark):
    from diffract.operators.cuts import standard_cuts

    pots = {p: track(True, 0.0, 0.0) for p in DIAGONALS["d45b_56t"]}
    r = standard_cuts(reconstruct(distill(events_frame(spark, [event_row(1, pots=pots)])))).first()
    assert r.cut1 and r.cut2 and r.cut7


def test_null_coordinate_counts_in_the_full_rate_only(spark):
    from pyspark.sql import functions as F

    from diffract.plans.rates import rate_comparison_table

    good = {p: track(True, 0.0, 0.0) for p in DIAGONALS["d45b_56t"]}
    broken = dict(good)
    broken[21] = track(True, None, 0.0)
    t = 1444860000 + 21000
    rows = [event_row(1, timestamp=t, pots=good), event_row(2, timestamp=t, pots=broken)]
    totals = rate_comparison_table(events_frame(spark, rows)).agg(
        F.sum("all_events").alias("a"), F.sum("cut1_events").alias("c")
    ).first()
    assert (totals.a, totals.c) == (2, 1)


def test_far_pot_residuals_vanish_for_consistent_hits(spark, tmp_path):
    from diffract.plans.calibration import far_pot_residuals

    o = DEFAULT_OPTICS
    rows = []
    for i, (ax, vx, ay) in enumerate([(3e-5, 0.01, 4e-5), (-2e-5, -0.02, 5e-5), (1e-5, 0.0, -6e-5)]):
        pots = hits(ax, vx, ay, 0.0)
        for pot, unit, s in ((5, o.L_1_F, -1), (104, o.R_1_F, 1)):
            pots[pot] = track(True, unit.v_x * vx + s * unit.L_x * ax, s * unit.L_y * ay)
        rows.append(event_row(i, pots=pots))
    events_frame(spark, rows).write.parquet(str(tmp_path / "rp_events.parquet"))
    got = far_pot_residuals(spark, str(tmp_path)).collect()
    assert {r.arm for r in got} == {"L", "R"}
    for r in got:
        assert r.n == 3 and abs(r.mean_dx) < 1e-9 and abs(r.mean_dy) < 1e-9
