"""Joining event rows with the small per-run and per-dataset tables.

The bookkeeping tables (runs, datasets, optics, cut parameters) hold a few
rows per run, however many events there are.  They are broadcast only after
their size is checked against a bound: the summed size of the stored tables
the small side is made from (no job is run).  Lookup tables are joined on
their keys, so the side is no larger than its tables; the optimizer's estimate
of the join itself would be their product.  Above the bound, or when no
estimate is available, the hint is left off and Spark decides -- with
adaptive execution it still broadcasts a side whose shuffled size turns out
small, and otherwise keeps a shuffle join, so a large table never reaches
every executor whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Bytes of the tables that ``df`` reads, if the optimizer knows them."""
    try:
        tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        return sum(int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its estimated size is at most ``max_bytes``."""
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join an event table with a small lookup table, broadcasting it if small."""
    return big.join(bounded_broadcast(small, max_bytes), on, how)
