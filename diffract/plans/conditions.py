"""Running conditions of the events: stretches of constant rate, and the latest luminosity reading."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.config import DEFAULT_DIAGONAL, diagonal_pots
from diffract.operators.lookup import bounded_broadcast
from diffract.operators.selection import distill
from diffract.plans.bookkeeping import unique_events
from diffract.plans.common import distilled
from diffract.sources.events import table_in

#: Seconds for which a luminosity reading holds if no newer one follows.
READING_SECONDS = 30
#: Scores closer than this, relative to their size, are equal up to rounding.
TIE = 1e-12


def constant_ranges(seconds: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
    """Best division of the span of ``seconds`` into ranges of constant rate: ``first, last, events`` of each.

    ``seconds`` are those with events, ascending, and ``counts`` their events.
    A range of ``n`` seconds with ``N`` events scores ``N*ln(N/n)`` less twice
    the logarithm of the whole span.  The highest total wins, then fewer
    ranges, then the one whose first differing range ends earlier.

    A range can only begin at a second with events or right after one: moved
    into a gap, a border always lowers the score.  The best division of the
    rest from each such place on is found from the back, each from those
    after it.  A place is given up as the end of a range once beginning a
    new range there can never be made up for.
    """
    edges = np.unique(np.concatenate([seconds, seconds + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(seconds, edges)]
    penalty = 2 * np.log(edges[-1] - edges[0])
    last = len(edges) - 1
    best, ranges, following = np.zeros(last + 1), np.zeros(last + 1, np.int64), np.zeros(last + 1, np.int64)
    ends = np.array([last])
    for start in range(last - 1, -1, -1):
        events, length = before[ends] - before[start], edges[ends] - edges[start]
        gain = events * np.log(np.maximum(events, 1) / length) + best[ends]
        tie = TIE * max(1.0, np.abs(gain).max())
        equal = np.flatnonzero(gain >= gain.max() - tie)
        chosen = equal[np.lexsort([ends[equal], ranges[ends[equal]]])[0]]
        best[start], ranges[start], following[start] = gain[chosen] - penalty, ranges[ends[chosen]] + 1, ends[chosen]
        ends = np.append(ends[gain >= best[start] - tie], start)
    found, start = [], 0
    while start < last:
        end = following[start]
        found.append((int(edges[start]), int(edges[end]) - 1, int(before[end] - before[start])))
        start = end
    return found


def stable_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of constant event rate in each run, from its first to its last event.

    Events are counted per run and second; one task then divides a run, whose
    rows are its seconds with events, however many events they hold.
    """
    events = distill(unique_events(spark, tables_dir, diagonal_pots(DEFAULT_DIAGONAL).values()))
    counts = events.groupBy("run_no", F.col("raw_timestamp").alias("second")).agg(F.count("*").alias("n"))

    def divide(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("second")
        found = constant_ranges(table["second"].to_numpy(), table["n"].to_numpy())
        first, last, n = (pa.array(column, pa.int64()) for column in zip(*found))
        return pa.table({"run_no": pa.array([key[0].as_py()] * len(found), pa.int32()), "first_second": first, "last_second": last, "events": n})

    ranges = counts.groupBy("run_no").applyInArrow(divide, "run_no int, first_second long, last_second long, events long")
    return ranges.withColumn("rate", F.col("events") / (F.col("last_second") - F.col("first_second") + 1))


def reading_per_second(readings: DataFrame, valid_seconds: int = READING_SECONDS) -> DataFrame:
    """``run_no, second, reading_second, luminosity``: the reading that holds at each second.

    A reading holds from its second until the next one of its run, and for at
    most ``valid_seconds`` more.  Written out per second, the latest earlier
    reading of an event is an ordinary join on run and second.
    """
    usable = readings.where("luminosity is not null and not isnan(luminosity)").dropDuplicates(["run_no", "second"])
    until = F.expr(f"least(second + {valid_seconds}, coalesce(lead(second) over (partition by run_no order by second) - 1, second + {valid_seconds}))")
    return usable.withColumn("until", until).select(
        "run_no", F.explode(F.sequence("second", "until")).alias("at"), F.col("second").alias("reading_second"), "luminosity"
    ).withColumnRenamed("at", "second")


def events_with_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distilled event with its fill, optics setting and latest luminosity reading of the last 30 seconds."""
    runs = table_in(spark, tables_dir, "runs").select("run_no", "fill_no", "beta_star_m")
    readings = reading_per_second(table_in(spark, tables_dir, "luminosity"))
    events = distilled(spark, tables_dir).select("event_id", "file_id", "run_no", F.col("raw_timestamp").alias("second"))
    events = events.join(bounded_broadcast(runs), "run_no", "left").join(bounded_broadcast(readings), ["run_no", "second"], "left")
    return events.select("event_id", "file_id", "run_no", "second", "fill_no", "beta_star_m", "reading_second", "luminosity")
