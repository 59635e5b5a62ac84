"""Linear cuts on reconstructed quantities.

A cut passes when ``|a*qa + b*qb + c| <= n_sigma*si``, boundary included.  The
residual ``a*qa + b*qb + c`` is kept as a column so that cut studies (widths,
centring, sigma scans) reuse it.  A NULL or NaN residual fails the cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diffract.config import CUT_QUANTITIES, N_SIGMA, STANDARD_CUTS, Cut
from diffract.functions.literals import double_literal


def quantity(expr: str) -> Column:
    """Column for a quantity name: a flat column or ``"<col> - <col>"``."""
    parts = [p.strip() for p in expr.split(" - ")]
    if len(parts) == 1:
        return F.col(parts[0])
    if len(parts) == 2:
        return F.col(parts[0]) - F.col(parts[1])
    raise ValueError(f"cannot read quantity {expr!r}")


def residual(cut: Cut) -> Column:
    """``a*qa + b*qb + c`` of one cut."""
    return F.lit(cut.a) * quantity(cut.qa) + F.lit(cut.b) * quantity(cut.qb) + F.lit(cut.c)


def passes(res: Column, si: float | Column, n_sigma: float | Column = N_SIGMA) -> Column:
    """Boolean pass flag of a residual; NULL and NaN fail, never NULL."""
    si_col = si if isinstance(si, Column) else F.lit(float(si))
    n_col = n_sigma if isinstance(n_sigma, Column) else F.lit(float(n_sigma))
    ok = ~F.isnan(res) & (F.abs(res) <= n_col * si_col)
    return F.coalesce(ok, F.lit(False))


def attach_cuts(df: DataFrame, cuts: Iterable[Cut] = STANDARD_CUTS) -> DataFrame:
    """Add one struct per cut with its two quantities and coefficients; NULL if a quantity is NULL."""
    return df.withColumns(
        {
            f"cut{c.cut_id}_record": F.when(quantity(c.qa).isNotNull() & quantity(c.qb).isNotNull(), F.struct(
                quantity(c.qa).alias("cqa"),
                quantity(c.qb).alias("cqb"),
                F.struct(
                    F.lit(c.a).alias("a"), F.lit(c.b).alias("b"), F.lit(c.c).alias("c"), F.lit(c.si).alias("si")
                ).alias("params"),
            ))
            for c in cuts
        }
    )


def _quantity_sql(expr: str) -> str:
    parts = [p.strip() for p in expr.split(" - ")]
    if len(parts) == 1:
        return f"`{parts[0]}`"
    if len(parts) == 2:
        return f"(`{parts[0]}` - `{parts[1]}`)"
    raise ValueError(f"cannot read quantity {expr!r}")


def residual_sql(cut: Cut) -> str:
    """``a*qa + b*qb + c`` of one cut as a SQL expression."""
    return f"{double_literal(cut.a)} * {_quantity_sql(cut.qa)} + {double_literal(cut.b)} * {_quantity_sql(cut.qb)} + {double_literal(cut.c)}"


def passes_sql(res: str, si: float, n_sigma: float = N_SIGMA) -> str:
    """The pass flag of a residual (a SQL expression) as SQL; never NULL."""
    return f"coalesce(NOT isnan({res}) AND abs({res}) <= {double_literal(n_sigma)} * {double_literal(si)}, false)"


def flag_cuts(df: DataFrame, cuts: Iterable[Cut] = STANDARD_CUTS, n_sigma: float = N_SIGMA) -> DataFrame:
    """Add ``r<id>`` residuals and ``cut<id>`` pass flags; no row is dropped.

    Each residual and flag is one SQL expression, so building them costs a
    call each; they equal :func:`residual` and :func:`passes`.
    """
    cuts = tuple(cuts)
    df = df.withColumns({f"r{c.cut_id}": F.expr(residual_sql(c)) for c in cuts})
    return df.withColumns({f"cut{c.cut_id}": F.expr(passes_sql(f"`r{c.cut_id}`", c.si, n_sigma)) for c in cuts})


def standard_cuts(df: DataFrame, n_sigma: float = N_SIGMA) -> DataFrame:
    """Residuals and flags of cuts 1, 2 and 7 as the analysis defines them."""
    return flag_cuts(df, STANDARD_CUTS, n_sigma)


def filter_cuts(df: DataFrame, cuts: Iterable[Cut] = STANDARD_CUTS, n_sigma: float = N_SIGMA) -> DataFrame:
    """Keep rows passing every cut."""
    cond = None
    for c in cuts:
        term = passes(residual(c), c.si, n_sigma)
        cond = term if cond is None else cond & term
    return df.where(cond)


def named_quantity(name: Column, quantities: Mapping[str, str] = CUT_QUANTITIES) -> Column:
    """Value of the quantity named in a string column; unknown names raise.

    Used when cut definitions come from a table: the name is resolved per row
    with a CASE expression over the known quantities.
    """
    expr = None
    for key, column_expr in quantities.items():
        value = quantity(column_expr)
        expr = F.when(name == key, value) if expr is None else expr.when(name == key, value)
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown cut quantity: "), F.coalesce(name, F.lit("NULL"))))
    ).cast("double")


def named_quantity_sql(name_column: str, quantities: Mapping[str, str] = CUT_QUANTITIES) -> str:
    """SQL form of :func:`named_quantity` over the string column ``name_column``."""
    branches = " ".join(
        f"WHEN `{name_column}` = '{key}' THEN {_quantity_sql(expr)}" for key, expr in quantities.items()
    )
    fail = f"raise_error(concat('unknown cut quantity: ', coalesce(`{name_column}`, 'NULL')))"
    return f"CAST(CASE {branches} ELSE {fail} END AS DOUBLE)"
