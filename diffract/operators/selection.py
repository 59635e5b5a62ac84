"""Event selection: choose a diagonal, require hits in both arms, rebase time.

All steps are narrow projections and filters, so Spark fuses them into the
scan's stage and pushes the ``valid`` tests down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diffract.config import DEFAULT_DIAGONAL, ROLES, TIME_ORIGIN, diagonal_pots, pot_column


def _check_columns(df: DataFrame, names: Iterable[str]) -> None:
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"missing pot column(s): {', '.join(missing)}")


def select_diagonal(df: DataFrame, diagonal: str = DEFAULT_DIAGONAL) -> DataFrame:
    """Rename the six pot columns of ``diagonal`` to their arm roles.

    Rows are not filtered and the other columns are kept.  An unknown diagonal
    or a missing pot column fails here rather than later in the plan.
    """
    pots = diagonal_pots(diagonal)
    source = {role: pot_column(pot) for role, pot in pots.items()}
    _check_columns(df, source.values())
    return df.withColumnsRenamed({src: role for role, src in source.items()})


def valid_count(roles: Iterable[str]) -> Column:
    """Number of valid pots among ``roles``; NULL when any flag is NULL."""
    total = None
    for role in roles:
        term = F.col(f"{role}.valid").cast("int")
        total = term if total is None else total + term
    return total


def arm_roles(arm: str) -> tuple[str, str, str]:
    if arm not in ("L", "R"):
        raise ValueError(f"arm must be 'L' or 'R', got {arm!r}")
    left_or_right = tuple(r for r in ROLES if r.startswith(arm))
    return left_or_right[0], left_or_right[1], left_or_right[2]


def require_arm_hits(df: DataFrame, arm: str, at_least: int = 2) -> DataFrame:
    """Keep events with at least ``at_least`` valid pots in one arm.

    A NULL flag makes the count NULL, which drops the row.
    """
    return df.where(valid_count(arm_roles(arm)) >= at_least)


COINCIDENCE_ROLES = ("L_2_N", "L_2_F", "R_2_N", "R_2_F")


def coincidence(roles: Iterable[str] = COINCIDENCE_ROLES) -> Column:
    """True when every listed pot has a valid track; NULL flags do not count."""
    cond = None
    for role in roles:
        term = F.coalesce(F.col(f"{role}.valid"), F.lit(False))
        cond = term if cond is None else cond & term
    return cond


def require_coincidence(df: DataFrame, roles: Iterable[str] = COINCIDENCE_ROLES) -> DataFrame:
    """Keep events where all reconstruction pots (2_N and 2_F) are valid."""
    return df.where(coincidence(roles))


def distilled_condition() -> Column:
    """Both arm-hit tests and the coincidence test as one predicate.

    Equal to ``valid_count(L) >= 2 & valid_count(R) >= 2 & coincidence()``,
    written as one SQL expression so that it costs a single call to build.
    """
    left = " + ".join(f"CAST({r}.valid AS INT)" for r in arm_roles("L"))
    right = " + ".join(f"CAST({r}.valid AS INT)" for r in arm_roles("R"))
    both = " AND ".join(f"coalesce({r}.valid, false)" for r in COINCIDENCE_ROLES)
    return F.expr(f"({left}) >= 2 AND ({right}) >= 2 AND {both}")


def rebase_time(df: DataFrame, origin: int | Column = TIME_ORIGIN, name: str = "timestamp") -> DataFrame:
    """Add ``timestamp = event_info_.timestamp - origin`` as a 64-bit integer."""
    origin_col = origin if isinstance(origin, Column) else F.lit(int(origin)).cast("long")
    return df.withColumn(name, F.col("event_info_.timestamp") - origin_col)


DISTILLED_COLUMNS = (
    "event_id",
    "file_id",
    "run_no",
    "event_no",
    "raw_timestamp",
    "timestamp",
) + ROLES


def distill(
    df: DataFrame,
    diagonal: str = DEFAULT_DIAGONAL,
    origin: int = TIME_ORIGIN,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Pick a diagonal, require hits in both arms and rebase event time.

    One filter and one projection, no shuffle.  Copies of an event are kept.
    ``keep`` names extra input columns to carry along (e.g. ``event_info_``).
    """
    selected = select_diagonal(df, diagonal)
    return selected.where(distilled_condition()).select(
        "event_id",
        "file_id",
        F.col("event_info_.run_no").alias("run_no"),
        F.col("event_info_.event_no").alias("event_no"),
        F.col("event_info_.timestamp").alias("raw_timestamp"),
        (F.col("event_info_.timestamp") - F.lit(int(origin)).cast("long")).alias("timestamp"),
        *ROLES,
        *keep,
    )


def project_events(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Keep the listed columns or nested fields."""
    return df.select(*columns)


def preview(df: DataFrame, n: int = 10, order_by: Iterable[Column | str] | None = None) -> DataFrame:
    """First ``n`` rows, in a repeatable order when ``order_by`` is given.

    With an order this is a top-k: Spark keeps ``n`` rows per task and merges
    them, never sorting the whole table.
    """
    if order_by is not None:
        df = df.orderBy(*order_by)
    return df.limit(n)


def distill_diagonals(
    df: DataFrame,
    diagonals: Iterable[str],
    origin: int = TIME_ORIGIN,
) -> DataFrame:
    """Distill several diagonals in one pass, with a ``diagonal`` column.

    Each event row yields one row per diagonal that keeps it (a row may be
    kept by several), built by exploding an array of per-diagonal structs:
    one scan and one narrow stage however many diagonals.  Rows that no
    diagonal can keep are filtered out first, in the Parquet reader.  The role
    columns carry ``valid``, ``x`` and ``y`` only.
    """
    candidates, coincidences = [], []
    for name in diagonals:
        pots = diagonal_pots(name)
        source = {role: pot_column(pot) for role, pot in pots.items()}
        _check_columns(df, source.values())
        left = " + ".join(f"CAST({source[r]}.valid AS INT)" for r in arm_roles("L"))
        right = " + ".join(f"CAST({source[r]}.valid AS INT)" for r in arm_roles("R"))
        both = " AND ".join(f"coalesce({source[r]}.valid, false)" for r in COINCIDENCE_ROLES)
        # Plain flags, which the reader can test; NULL counts as false in a filter.
        coincidences.append("(" + " AND ".join(f"{source[r]}.valid" for r in COINCIDENCE_ROLES) + ")")
        # Only the fields the analysis reads, so the scan prunes the rest.
        roles = ", ".join(
            f"'{role}', named_struct('valid', {src}.valid, 'x', {src}.x, 'y', {src}.y)"
            for role, src in source.items()
        )
        candidates.append(
            f"named_struct('diagonal', '{name}', "
            f"'keep', coalesce(({left}) >= 2 AND ({right}) >= 2 AND {both}, false), {roles})"
        )
    # One expression for all diagonals: a single call to build, however many.
    kept = F.expr(f"filter(array({', '.join(candidates)}), d -> d.keep)")
    exploded = df.where(" OR ".join(coincidences)).select(
        "event_id",
        "file_id",
        F.col("event_info_.run_no").alias("run_no"),
        F.col("event_info_.event_no").alias("event_no"),
        F.col("event_info_.timestamp").alias("raw_timestamp"),
        (F.col("event_info_.timestamp") - F.lit(int(origin)).cast("long")).alias("timestamp"),
        F.explode(kept).alias("d"),
    )
    return exploded.select(
        "event_id", "file_id", "run_no", "event_no", "raw_timestamp", "timestamp",
        F.col("d.diagonal").alias("diagonal"), *[F.col(f"d.{r}").alias(r) for r in ROLES],
    )
