"""Reconstruction of scattering angles, vertices and momentum transfer.

Each quantity is a native Column expression over the hit coordinates of the
near (2_N) and far (2_F) pots of each arm, so the whole reconstruction runs
inside whole-stage generated code.  Fixed optics enter the plan as literals,
whose determinants Spark folds once; per-dataset optics are columns brought in
by a join.

For one arm with near pot N, far pot F and sign s (-1 left, +1 right):

    D_x   = v_xN*L_xF - v_xF*L_xN
    th_x  = s*(v_xN*x_F - v_xF*x_N)/D_x
    vtx_x = (x_N*L_xF - x_F*L_xN)/D_x
    th_y  = s*(y_N/L_yN + y_F/L_yF)/2
    vtx_y = (y_N*L_yF - y_F*L_yN)/(v_yN*L_yF - v_yF*L_yN)

The double-arm values are the left/right means; th, phi and t follow from them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diffract.config import DEFAULT_ENVIRONMENT, Environment, Optics, UnitOptics
from diffract.functions.literals import double_literal

ARM_FIELDS = ("th_x", "th_y", "vtx_x", "vtx_y")
KINEMATICS_COLUMNS = (
    tuple(f"left_{f}" for f in ARM_FIELDS)
    + tuple(f"right_{f}" for f in ARM_FIELDS)
    + tuple(f"double_{f}" for f in ARM_FIELDS)
    + ("th", "phi", "t_x", "t_y", "t")
)
COORDINATES = tuple(f"{role}.{axis}" for role in ("L_2_N", "L_2_F", "R_2_N", "R_2_F") for axis in ("x", "y"))


OPTICS_TERMS = ("v_x", "L_x", "v_y", "L_y")
#: Near pot, far pot, sign and column prefix of each arm.
ARMS = {"L": ("L_2_N", "L_2_F", -1, "left"), "R": ("R_2_N", "R_2_F", 1, "right")}


def determinants(near: UnitOptics, far: UnitOptics) -> tuple[float, float]:
    """The horizontal and vertical reconstruction determinants of a pot pair."""
    d_x = near.v_x * far.L_x - far.v_x * near.L_x
    d_y = near.v_y * far.L_y - far.v_y * near.L_y
    return d_x, d_y


def check_pair(near: UnitOptics, far: UnitOptics, label: str) -> None:
    """Reject optics that would divide by zero (Spark raises under ANSI mode)."""
    d_x, d_y = determinants(near, far)
    if d_x == 0 or d_y == 0 or near.L_y == 0 or far.L_y == 0:
        raise ValueError(f"optics of {label} cannot reconstruct: D_x={d_x}, D_y={d_y}")


def arm_expressions(arm: str, optics: Optics | dict[str, str]) -> dict[str, str]:
    """SQL expressions of th_x, th_y, vtx_x, vtx_y of arm 'L' or 'R'.

    ``optics`` holds either fixed values, whose determinants must not be zero,
    or per role the prefix of its ``v_x`` ... ``L_y`` columns; there a zero
    determinant gives NULL.  Spark folds what is constant.
    """
    if arm not in ARMS:
        raise ValueError(f"arm must be 'L' or 'R', got {arm!r}")
    near, far, sign, _ = ARMS[arm]
    if isinstance(optics, Optics):
        check_pair(optics.role(near), optics.role(far), f"{near}/{far}")
        n, f = ({k: double_literal(getattr(optics.role(role), k)) for k in OPTICS_TERMS} for role in (near, far))
    else:
        n, f = ({k: f"`{optics[role]}{k}`" for k in OPTICS_TERMS} for role in (near, far))
    d_x = f"{n['v_x']} * {f['L_x']} - {f['v_x']} * {n['L_x']}"
    d_y = f"{n['v_y']} * {f['L_y']} - {f['v_y']} * {n['L_y']}"
    minus = "-" if sign < 0 else ""
    return {
        "th_x": f"{minus}try_divide({n['v_x']} * {far}.x - {f['v_x']} * {near}.x, {d_x})",
        "th_y": f"{minus}(try_divide({near}.y, {n['L_y']}) + try_divide({far}.y, {f['L_y']})) / 2.0e0",
        "vtx_x": f"try_divide({near}.x * {f['L_x']} - {far}.x * {n['L_x']}, {d_x})",
        "vtx_y": f"try_divide({near}.y * {f['L_y']} - {far}.y * {n['L_y']}, {d_y})",
    }


def _arm_columns(arm: str, optics: Optics | dict[str, str], coordinates: Iterable[str]) -> dict[str, Column]:
    """The four columns of one arm, NULL where any of ``coordinates`` is."""
    guard = " AND ".join(f"{c} IS NOT NULL" for c in coordinates)
    return {f"{ARMS[arm][3]}_{k}": F.expr(f"CASE WHEN {guard} THEN {v} END") for k, v in arm_expressions(arm, optics).items()}


def single_arm(df: DataFrame, arm: str, environment: Environment = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Add ``<arm>_th_x``, ``_th_y``, ``_vtx_x``, ``_vtx_y`` for arm 'L' or 'R'.

    A NULL coordinate of the arm makes all four of its values NULL.
    """
    return df.withColumns(_arm_columns(arm, environment.optics, [c for c in COORDINATES if c.startswith(arm)]))


def reconstruct(
    df: DataFrame,
    environment: Environment = DEFAULT_ENVIRONMENT,
    momentum: Column | None = None,
    optics_prefixes: dict[str, str] | None = None,
) -> DataFrame:
    """Add the 17 flat kinematics columns to a distilled table.

    Any NULL among the eight coordinates makes all seventeen NULL, as for a
    per-event function of the eight values; NaN propagates.  By default the
    optics and momentum of ``environment`` are used.  ``optics_prefixes``
    (role -> prefix of its ``v_x`` ... ``L_y`` columns) takes per-row optics
    and ``momentum`` a per-row beam momentum.
    """
    optics = optics_prefixes or environment.optics
    arms = df.withColumns(_arm_columns("L", optics, COORDINATES) | _arm_columns("R", optics, COORDINATES))
    p = float(environment.momentum.p) if momentum is None else momentum
    return momentum_transfer(polar_angles(combine_arms(arms)), p)


def combine_arms(df: DataFrame) -> DataFrame:
    """Double-arm means of the four per-arm quantities."""
    return df.withColumns(
        {f"double_{k}": (F.col(f"left_{k}") + F.col(f"right_{k}")) / F.lit(2.0) for k in ARM_FIELDS}
    )


def _arm_quantity(df: DataFrame, arm: str, optics: Optics, field: str) -> DataFrame:
    value = arm_expressions(arm, optics)[field]
    return df.withColumn(f"{ARMS[arm][3]}_{field}", F.expr(value))


def arm_angle_x(df: DataFrame, arm: str, optics: Optics = DEFAULT_ENVIRONMENT.optics) -> DataFrame:
    """Add ``<arm>_th_x = s*(v_xN*x_F - v_xF*x_N)/D_x`` for arm 'L' or 'R'."""
    return _arm_quantity(df, arm, optics, "th_x")


def arm_vertex_x(df: DataFrame, arm: str, optics: Optics = DEFAULT_ENVIRONMENT.optics) -> DataFrame:
    """Add ``<arm>_vtx_x = (x_N*L_xF - x_F*L_xN)/D_x``."""
    return _arm_quantity(df, arm, optics, "vtx_x")


def arm_angle_y(df: DataFrame, arm: str, optics: Optics = DEFAULT_ENVIRONMENT.optics) -> DataFrame:
    """Add ``<arm>_th_y = s*(y_N/L_yN + y_F/L_yF)/2``, the mean of two single-pot estimates."""
    return _arm_quantity(df, arm, optics, "th_y")


def arm_vertex_y(df: DataFrame, arm: str, optics: Optics = DEFAULT_ENVIRONMENT.optics) -> DataFrame:
    """Add ``<arm>_vtx_y = (y_N*L_yF - y_F*L_yN)/D_y``."""
    return _arm_quantity(df, arm, optics, "vtx_y")


def polar_angles(df: DataFrame) -> DataFrame:
    """Add ``th`` and ``phi`` from the double-arm angles."""
    th_x, th_y = F.col("double_th_x"), F.col("double_th_y")
    return df.withColumns({"th": F.sqrt(th_x * th_x + th_y * th_y), "phi": F.atan2(th_y, th_x)})


def momentum_transfer(df: DataFrame, p: float | Column = DEFAULT_ENVIRONMENT.momentum.p) -> DataFrame:
    """Add ``t_x = p^2*th_x^2``, ``t_y = p^2*th_y^2`` and ``t = t_x + t_y`` (never negative)."""
    pc = p.cast("double") if isinstance(p, Column) else F.lit(float(p))
    th_x, th_y = F.col("double_th_x"), F.col("double_th_y")
    return df.withColumns({"t_x": pc * pc * th_x * th_x, "t_y": pc * pc * th_y * th_y}).withColumn(
        "t", F.col("t_x") + F.col("t_y")
    )
