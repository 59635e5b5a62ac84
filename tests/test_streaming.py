"""Streaming jobs: files arriving over several micro-batches, a stop and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from support import assert_same_rows, rows_of_spark
from diffract.plans.rates import rate_comparison_table
from diffract.sources.events import events_in
from diffract.streaming.jobs import (
    current_counts,
    dense_rate_table,
    event_stream,
    rate_counts,
    start_aggregation,
)


def test_stream_over_arriving_files_survives_restart(spark, odd):
    events = events_in(spark, odd)
    source = tempfile.mkdtemp(prefix="diffract-src-")
    work = tempfile.mkdtemp(prefix="diffract-stream-")
    file_ids = sorted(r.file_id for r in events.select("file_id").distinct().collect())
    half = file_ids[len(file_ids) // 2]
    # First half of the files arrives, the query runs and stops.
    events.where(F.col("file_id") < half).repartition(4).write.mode("append").parquet(source)
    q = start_aggregation(rate_counts(event_stream(spark, source, 2)), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    # The rest arrives, including rows far later in time; the query restarts.
    events.where(F.col("file_id") >= half).repartition(3).write.mode("append").parquet(source)
    for _ in range(2):
        q = start_aggregation(rate_counts(event_stream(spark, source, 2)), f"{work}/ck", f"{work}/out")
        q.awaitTermination()
    got = dense_rate_table(current_counts(spark, f"{work}/out", ["bin"])).select("slot", "bin", "low", "high", "all_events", "cut1_events")
    assert_same_rows(rows_of_spark(got), rows_of_spark(rate_comparison_table(events)))


def test_windowed_stream_counts_very_late_files(spark):
    from support import event_row, events_frame, track

    from diffract.config import DIAGONALS
    from diffract.streaming.jobs import minute_rate_counts

    pots = {p: track(True, 0.0, 0.0) for p in DIAGONALS["d45b_56t"]}
    source = tempfile.mkdtemp(prefix="diffract-src-")
    work = tempfile.mkdtemp(prefix="diffract-stream-")
    recent = [event_row(i, run_no=10409, timestamp=1444880000 + 3600 + i, pots=pots) for i in range(3)]
    # Made-up events a day older than the first file, arriving after it.
    old = [event_row(100 + i, run_no=10409, timestamp=1444880000 - 86400 + i, pots=pots) for i in range(2)]
    events_frame(spark, recent).write.mode("append").parquet(source)
    q = start_aggregation(minute_rate_counts(event_stream(spark, source)), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    events_frame(spark, old).write.mode("append").parquet(source)
    q = start_aggregation(minute_rate_counts(event_stream(spark, source)), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    written = spark.read.parquet(f"{work}/out")
    got = current_counts(spark, f"{work}/out", ["run_no", "window_start"])
    got = got.agg(F.sum("events").alias("n"), F.count(F.lit(1)).alias("windows")).first()
    assert got.n == 5 and got.windows >= 2
    # The second start wrote only the minutes of the late events.
    assert written.count() == got.windows
