"""Building blocks shared by the analysis jobs: read, distill, reconstruct, flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.config import DEFAULT_DIAGONAL, TIME_ORIGIN, TIMESTAMP_MAX, TIMESTAMP_MIN, standard_cut
from diffract.functions.binning import Axis, rate_axis
from diffract.operators.cuts import passes_sql, residual_sql, standard_cuts
from diffract.operators.kinematics import reconstruct
from diffract.operators.selection import distill
from diffract.sources.events import events_in

RATE_AXIS: Axis = rate_axis(TIMESTAMP_MIN, TIMESTAMP_MAX)
"""One bin per second of the default window: 10,601 bins over [20899.5, 31500.5)."""


def distilled(spark: SparkSession, tables_dir: str, diagonal: str = DEFAULT_DIAGONAL, origin: int = TIME_ORIGIN) -> DataFrame:
    """Distilled events of a table folder's ``rp_events``."""
    return distill(events_in(spark, tables_dir), diagonal, origin)


def kinematics(spark: SparkSession, tables_dir: str, diagonal: str = DEFAULT_DIAGONAL) -> DataFrame:
    """Distilled events with the 17 kinematics columns."""
    return reconstruct(distilled(spark, tables_dir, diagonal))


def flagged(spark: SparkSession, tables_dir: str, diagonal: str = DEFAULT_DIAGONAL) -> DataFrame:
    """Distilled events with kinematics, cut residuals and cut flags."""
    return standard_cuts(kinematics(spark, tables_dir, diagonal))


def cut1_flag() -> Column:
    """Pass flag of the standard cut 1 on a reconstructed table."""
    c = standard_cut(1)
    return F.expr(passes_sql(f"({residual_sql(c)})", c.si))


def elastic_flag() -> Column:
    """Rows passing cuts 1, 2 and 7 together (requires flagged columns)."""
    return F.col("cut1") & F.col("cut2") & F.col("cut7")
