"""Small operators: selections, projections, lookups, caching and event rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from diffract.operators.histograms import count_events, event_rate, histogram_shifted, histogram_where
from diffract.operators.lookup import bounded_broadcast, join_small
from diffract.operators.selection import preview, project_events
from diffract.sources.sinks import cache_events


def test_histogram_where_counts_selected_rows(spark):
    df = spark.createDataFrame([(1.0, True), (1.0, False), (3.0, True)], "v double, s boolean")
    h = {r.bin: r.entries for r in histogram_where(df, F.col("v"), 2, 0.0, 4.0, F.col("s")).collect()}
    assert h[0] == 1 and h[1] == 1


def test_shifted_histogram_and_event_rate(spark):
    df = spark.createDataFrame([(10,), (11,), (11,)], "t long")
    rate = {r.bin: r.entries for r in event_rate(df, F.col("t"), 10, 12).collect()}
    assert rate[0] == 1 and rate[1] == 2 and rate[2] == 0
    shifted = {r.bin: r.entries for r in histogram_shifted(df, F.col("t"), 10, 3, -0.5, 2.5).collect()}
    assert shifted[0] == 1 and shifted[1] == 2


def test_count_project_preview_and_cache(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert count_events(df).first().events == 3
    assert project_events(df, ["v"]).columns == ["v"]
    assert [r.k for r in preview(df, 2, [F.col("k")]).collect()] == [1, 2]
    cached = cache_events(df, "cached_for_test")
    assert spark.catalog.isCached("cached_for_test") and cached.count() == 3
    spark.catalog.uncacheTable("cached_for_test")


def test_lookup_join_broadcasts_only_small_sides(spark):
    big = spark.range(1000).select((F.col("id") % 3).alias("k"))
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two")], "k long, name string")
    joined = join_small(big, small, "k")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ResolvedHint" not in bounded_broadcast(small, max_bytes=1)._jdf.queryExecution().analyzed().toString()
