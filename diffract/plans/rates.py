"""Event-rate jobs: per-second histograms of distilled events, with and without cuts.

The flagship, :func:`rate_comparison`, reads the events once, distills,
reconstructs and flags them in one narrow stage, and fills both series -- all
events and those passing cut 1 -- in a single aggregation on the slot
number.  Only ``bins + 3`` partial counts per task cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from diffract.config import (
    DEFAULT_DIAGONAL,
    DEFAULT_ENVIRONMENT,
    DIAGONALS,
    N_SIGMA,
    TIME_ORIGIN,
    TIMESTAMP_MIN,
    Cut,
    Environment,
)
from diffract.operators.cuts import passes_sql, residual_sql
from diffract.functions.binning import Axis
from diffract.operators.histograms import fill, fill_by
from diffract.operators.kinematics import reconstruct
from diffract.operators.selection import distill, distill_diagonals
from diffract.plans.common import RATE_AXIS, cut1_flag, flagged
from diffract.plans.sql_statements import (
    FLAGGED_CTE,
    dense_histogram_sql,
    distilled_cte,
    flagged_cte,
    keyed_histogram_sql,
    kinematics_cte,
)
from diffract.sources.events import events_in
from diffract.sources.sinks import fresh_folder, write_histogram


def rate_comparison_table(
    events: DataFrame,
    axis: Axis = RATE_AXIS,
    origin: int = TIME_ORIGIN,
    diagonal: str = DEFAULT_DIAGONAL,
    environment: Environment = DEFAULT_ENVIRONMENT,
    cut: Cut | None = None,
    n_sigma: float = N_SIGMA,
) -> DataFrame:
    """Per-second counts of distilled events, all and passing a cut (cut 1 by default).

    Columns ``slot, bin, low, high, all_events, cut1_events``; every slot of
    the axis is present.  One scan, one narrow stage, one aggregation.
    """
    kin = reconstruct(distill(events, diagonal, origin), environment)
    flag = cut1_flag() if cut is None else F.expr(passes_sql(f"({residual_sql(cut)})", cut.si, n_sigma))
    return fill(kin, F.col("timestamp"), axis, {"all_events": None, "cut1_events": flag})


def rate_comparison(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rate comparison of the default dataset window, written to ``output``.

    Returns the stored histogram table.
    """
    hist = rate_comparison_table(events_in(spark, tables_dir))
    return write_histogram(hist, output or fresh_folder(spark, "rate_comparison"))


RATE_COMPARISON_SQL = (
    "WITH"
    + FLAGGED_CTE
    + ","
    + dense_histogram_sql('"timestamp"', 10601, 20899.5, 31500.5, "flagged", {"all_events": "true", "cut1_events": "cut1"})
)


def rate_comparison_all_cuts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-second counts for all events and each cut selection, one pass."""
    f = flagged(spark, tables_dir)
    hist = fill(
        f,
        F.col("timestamp"),
        RATE_AXIS,
        {
            "all_events": None,
            "cut1_events": F.col("cut1"),
            "cut2_events": F.col("cut2"),
            "cut7_events": F.col("cut7"),
            "cut12_events": F.col("cut1") & F.col("cut2"),
            "cut127_events": F.col("cut1") & F.col("cut2") & F.col("cut7"),
        },
    )
    return write_histogram(hist, output or fresh_folder(spark, "rate_comparison_all_cuts"))


RATE_COMPARISON_ALL_CUTS_SQL = (
    "WITH"
    + FLAGGED_CTE
    + ","
    + dense_histogram_sql(
        '"timestamp"',
        10601,
        20899.5,
        31500.5,
        "flagged",
        {
            "all_events": "true",
            "cut1_events": "cut1",
            "cut2_events": "cut2",
            "cut7_events": "cut7",
            "cut12_events": "cut1 AND cut2",
            "cut127_events": "cut1 AND cut2 AND cut7",
        },
    )
)


def diagonal_rate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate comparison for each of the four declared diagonals.

    One scan: each event row is distilled for every diagonal at once (a row
    may count in several), then one aggregation keyed by (diagonal, slot)
    fills all eight series.
    """
    rows = reconstruct(distill_diagonals(events_in(spark, tables_dir), DIAGONALS))
    return fill_by(
        rows,
        ["diagonal"],
        F.col("timestamp"),
        RATE_AXIS,
        {"all_events": None, "cut1_events": cut1_flag()},
        known_groups=[(name,) for name in DIAGONALS],
    )


def rate_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraction of distilled events passing cut 1, per second with events."""
    hist = rate_comparison_table(events_in(spark, tables_dir))
    return hist.where((F.col("slot") == "bin") & (F.col("all_events") > 0)).select(
        (F.lit(TIMESTAMP_MIN) + F.col("bin")).cast("long").alias("second"),
        "all_events",
        "cut1_events",
        (F.col("cut1_events") / F.col("all_events")).alias("ratio"),
    )


def top_rate_seconds(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest seconds of the window (a top-k over the histogram)."""
    hist = rate_comparison_table(events_in(spark, tables_dir))
    busy = hist.where((F.col("slot") == "bin") & (F.col("all_events") > 0)).select(
        (F.lit(TIMESTAMP_MIN) + F.col("bin")).cast("long").alias("second"), "all_events", "cut1_events"
    )
    top = busy.orderBy(F.col("all_events").desc(), F.col("second").asc()).limit(k)
    return top.select(
        # ``top`` holds at most k rows, so this unpartitioned window is bounded.
        F.row_number().over(Window.orderBy(F.col("all_events").desc(), F.col("second").asc())).alias("rank"),
        "second",
        "all_events",
        "cut1_events",
    )


# ------------------------------------------------------------------ the same results in plain SQL

_RATE_HISTOGRAM = (
    "WITH"
    + FLAGGED_CTE
    + ",\nrated AS (SELECT 1 AS one, * FROM flagged),"
    + keyed_histogram_sql(
        "rated", ["one"], '"timestamp"', 10601, 20899.5, 31500.5,
        {"all_events": "true", "cut1_events": "cut1"}, "SELECT 1 AS one",
    )
)

RATE_RATIO_SQL = (
    _RATE_HISTOGRAM
    + """
SELECT 20900 + bin AS second, all_events, cut1_events, cut1_events / all_events AS ratio
FROM h WHERE slot = 'bin' AND all_events > 0"""
)

TOP_RATE_SECONDS_SQL = (
    _RATE_HISTOGRAM
    + """
SELECT CAST(row_number() OVER (ORDER BY all_events DESC, 20900 + bin) AS INTEGER) AS rank,
  20900 + bin AS second, all_events, cut1_events
FROM h WHERE slot = 'bin' AND all_events > 0
ORDER BY all_events DESC, second LIMIT 20"""
)

DIAGONAL_RATE_COMPARISON_SQL = (
    "WITH"
    + ",".join(
        distilled_cte(name, f"d_{name}") + "," + kinematics_cte(f"d_{name}", f"k_{name}") + ","
        + flagged_cte(f"k_{name}", f"f_{name}")
        for name in DIAGONALS
    )
    + ",\nall_diagonals AS ("
    + "\n  UNION ALL ".join(f"SELECT '{name}' AS diagonal, \"timestamp\", cut1 FROM f_{name}" for name in DIAGONALS)
    + "\n),"
    + keyed_histogram_sql(
        "all_diagonals", ["diagonal"], '"timestamp"', 10601, 20899.5, 31500.5,
        {"all_events": "true", "cut1_events": "cut1"},
        "SELECT * FROM (VALUES " + ", ".join(f"('{n}')" for n in DIAGONALS) + ") g(diagonal)",
    )
    + "\nSELECT * FROM h"
)
