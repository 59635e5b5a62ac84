"""Equal-width binning as Column expressions.

A value falls in one of ``bins + 3`` slots, tested in this order:

    NaN or NULL   -> 'missing'    bin = bins + 1
    v <  low      -> 'underflow'  bin = -1
    v >= high     -> 'overflow'   bin = bins
    otherwise     -> 'bin'        bin = least(floor(bins*(v - low)/(high - low)), bins - 1)

In-range bin k spans [low + k*w, low + (k+1)*w) with w = (high - low)/bins;
the three flow slots have NULL edges.  NaN is tested first because Spark's
``floor(NaN)`` is 0 and ``NaN >= x`` is true.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from diffract.functions.literals import double_literal

SLOT_BIN = "bin"
SLOT_UNDERFLOW = "underflow"
SLOT_OVERFLOW = "overflow"
SLOT_MISSING = "missing"


@dataclass(frozen=True)
class Axis:
    """``bins`` equal-width bins over [low, high)."""

    bins: int
    low: float
    high: float

    def __post_init__(self) -> None:
        if int(self.bins) != self.bins or self.bins < 1:
            raise ValueError(f"bins must be a positive integer, got {self.bins}")
        if not self.high > self.low:
            raise ValueError(f"high must exceed low, got [{self.low}, {self.high})")

    @property
    def span(self) -> float:
        return float(self.high) - float(self.low)

    @property
    def width(self) -> float:
        return self.span / self.bins

    @property
    def missing_bin(self) -> int:
        return self.bins + 1

    def bin_of(self, value: Column) -> Column:
        """Slot number of a numeric value (see module docstring)."""
        v = value.cast("double")
        inside = F.least(
            F.floor(F.lit(self.bins) * (v - F.lit(float(self.low))) / F.lit(self.span)),
            F.lit(self.bins - 1).cast("long"),
        )
        return (
            F.when(v.isNull() | F.isnan(v), F.lit(self.bins + 1).cast("long"))
            .when(v < F.lit(float(self.low)), F.lit(-1).cast("long"))
            .when(v >= F.lit(float(self.high)), F.lit(self.bins).cast("long"))
            .otherwise(inside)
        )

    def bin_sql(self, name: str) -> str:
        """The same slot number as a SQL expression over column ``name``.

        One expression string costs a single call to build, which matters
        when a plan holds many axes.
        """
        v = f"CAST(`{name}` AS DOUBLE)"
        low, high, span = double_literal(self.low), double_literal(self.high), double_literal(self.span)
        return (
            f"CASE WHEN {v} IS NULL OR isnan({v}) THEN CAST({self.bins + 1} AS BIGINT) "
            f"WHEN {v} < {low} THEN CAST(-1 AS BIGINT) "
            f"WHEN {v} >= {high} THEN CAST({self.bins} AS BIGINT) "
            f"ELSE least(FLOOR({self.bins} * ({v} - {low}) / {span}), CAST({self.bins - 1} AS BIGINT)) END"
        )

    def slot_sql(self, name: str = "bin") -> str:
        """Slot label of the slot number in column ``name``, as SQL."""
        b = f"`{name}`"
        return (
            f"CASE WHEN {b} = -1 THEN '{SLOT_UNDERFLOW}' WHEN {b} = {self.bins} THEN '{SLOT_OVERFLOW}' "
            f"WHEN {b} = {self.bins + 1} THEN '{SLOT_MISSING}' ELSE '{SLOT_BIN}' END"
        )

    def edge_sql(self, name: str = "bin", upper: bool = False) -> str:
        """Lower (or upper) edge of the slot in column ``name``, as SQL; NULL for flow slots."""
        b = f"`{name}`"
        k = f"({b} + 1)" if upper else b
        return (
            f"CASE WHEN {b} >= 0 AND {b} < {self.bins} "
            f"THEN {double_literal(self.low)} + {k} * {double_literal(self.width)} END"
        )

    def slot_of(self, bin_col: Column) -> Column:
        return slot_name(bin_col, F.lit(self.bins))

    def low_of(self, bin_col: Column) -> Column:
        return F.when(
            (bin_col >= 0) & (bin_col < self.bins), F.lit(float(self.low)) + bin_col * F.lit(self.width)
        )

    def high_of(self, bin_col: Column) -> Column:
        return F.when(
            (bin_col >= 0) & (bin_col < self.bins), F.lit(float(self.low)) + (bin_col + 1) * F.lit(self.width)
        )


def slot_name(bin_col: Column, bins: Column) -> Column:
    """Slot label of a bin number for an axis of ``bins`` bins."""
    return (
        F.when(bin_col == -1, F.lit(SLOT_UNDERFLOW))
        .when(bin_col == bins, F.lit(SLOT_OVERFLOW))
        .when(bin_col == bins + 1, F.lit(SLOT_MISSING))
        .otherwise(F.lit(SLOT_BIN))
    )


def rate_axis(first: int, last: int) -> Axis:
    """One bin per whole second from ``first`` to ``last`` inclusive.

    Edges sit on half seconds so that each bin is centred on its second.
    """
    if last < first:
        raise ValueError(f"empty time window [{first}, {last}]")
    return Axis(int(last) - int(first) + 1, float(first) - 0.5, float(last) + 0.5)
