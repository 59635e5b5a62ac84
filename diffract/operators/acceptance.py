"""Which part of the azimuth the detectors see at a given scattering angle.

A pot sees tracks inside a rectangle.  With ``x = s*L_x*th*cos(phi)`` and
``y = s*L_y*th*sin(phi)`` that is a rectangle of the angles ``th*cos(phi)`` and
``th*sin(phi)``, and so is the region that all pots see.  The visible
directions at one ``th`` are the arcs of a circle inside that rectangle; their
length follows from its edges, without sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diffract.config import LEFT_POTS

REGION = ("x_low", "x_high", "y_low", "y_high")


def visible_region(optics: DataFrame, limits: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, region``: the range of both angles that all pots of ``optics(keys, pot_id, L_x, L_y)`` see.

    ``limits`` gives ``pot_id, x_min, x_max, y_min, y_max``; a pot without a
    row there sees everything.
    """
    sign = F.when(F.col("pot_id").isin(*LEFT_POTS), -1.0).otherwise(1.0)
    pots = optics.join(limits, "pot_id", "left").withColumns({"k_x": sign * F.col("L_x"), "k_y": sign * F.col("L_y")})

    def edge(axis: str, low: bool) -> str:
        near, far = ("min", "max") if low else ("max", "min")
        unlimited, nothing = ("-Infinity", "Infinity") if low else ("Infinity", "-Infinity")
        return (
            f"case when {axis}_min is null then double('{unlimited}') when k_{axis} > 0 then {axis}_{near} / k_{axis}"
            f" when k_{axis} < 0 then {axis}_{far} / k_{axis}"
            f" else double(if({axis}_min <= 0 and {axis}_max >= 0, '{unlimited}', '{nothing}')) end"
        )

    edges = [F.expr(f"{'max' if low else 'min'}({edge(axis, low)})") for axis in "xy" for low in (True, False)]
    return pots.groupBy(*keys).agg(F.struct(*(e.alias(name) for e, name in zip(edges, REGION))).alias("region"))


def visible_share(th: str = "th", region: str = "region") -> Column:
    """Share of the full circle of directions at ``th`` that lies inside ``region``, 0 to 1."""

    def angle(inverse: str, edge: str, least: int, sign: str = "") -> str:
        return f"{inverse}(least(1e0, greatest({least}e0, {sign}{region}.{edge} / nullif({th}, 0e0))))"

    # Directions from `first` to `last` on the upper half circle, and mirrored on the lower one, have a visible cosine.
    first, last = angle("acos", "x_high", -1), angle("acos", "x_low", -1)

    def overlap(low: str, high: str) -> str:
        return f"greatest(0e0, least({last}, {high}) - greatest({first}, {low}))"

    arcs = []
    for low, high, sign in (("y_low", "y_high", ""), ("y_high", "y_low", "-")):
        a, b = angle("asin", low, 0, sign), angle("asin", high, 0, sign)
        arcs += [overlap(a, b), overlap(f"pi() - {b}", f"pi() - {a}")]
    inside = " and ".join(f"{region}.{a}_low <= 0 and {region}.{a}_high >= 0" for a in "xy")
    return F.expr(f"case when {th} = 0 then double(int({inside})) else ({' + '.join(arcs)}) / (2 * pi()) end")


def is_visible(th: str = "th", phi: str = "phi", region: str = "region") -> Column:
    """Whether a direction lies inside ``region``, edges included; NULL and NaN do not."""
    inside = " and ".join(
        f"{th} * {f}({phi}) >= {region}.{a}_low and {th} * {f}({phi}) <= {region}.{a}_high" for a, f in (("x", "cos"), ("y", "sin"))
    )
    return F.expr(f"coalesce({inside} and not isnan({th} * cos({phi})), false)")
