"""Stored tables: idempotent upserts, resumable incremental histograms, per-run replacement."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, rows_of_spark
from diffract.plans.bookkeeping import (
    BAD_REASONS,
    arrival_order,
    clean_events,
    ingest,
    merge_run_histograms,
    process_next_files,
    read_run_histograms,
    stored_histogram,
    upsert_run_histograms,
)
from diffract.plans.rates import rate_comparison_table
from diffract.sources.events import events_in, table_in
from diffract.sources.sinks import list_folders


def scratch() -> str:
    return tempfile.mkdtemp(prefix="diffract-test-")


def test_ingest_twice_and_in_any_order_gives_the_same_table(spark, odd):
    events, runs = events_in(spark, odd), table_in(spark, odd, "runs")
    once = scratch()
    clean, bad = ingest(spark, events, runs, once)
    first = rows_of_spark(clean)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= set(BAD_REASONS) and reasons
    assert clean.groupBy("event_id").count().where(F.col("count") > 1).count() == 0
    quarantined = bad.count()
    # A load replaces the partitions it touches: tables are read again after it.
    _, bad_again = ingest(spark, events, runs, once)
    assert_same_rows(rows_of_spark(clean_events(spark, once)), first)
    assert bad_again.count() == quarantined
    split = scratch()
    ingest(spark, events.where(F.col("file_id") % 2 == 1), runs, split)
    ingest(spark, events.where(F.col("file_id") % 2 == 0), runs, split)
    assert_same_rows(rows_of_spark(clean_events(spark, split)), first)


def test_a_load_that_stops_loses_nothing(spark, odd, monkeypatch):
    events, runs, store = events_in(spark, odd), table_in(spark, odd, "runs"), scratch()
    half = events.where(F.col("event_id") % 2 == 0)
    ingest(spark, half, runs, store)
    before = rows_of_spark(clean_events(spark, store))
    with monkeypatch.context() as stopped:
        stopped.setattr("diffract.plans.bookkeeping.list_folders", lambda *a: 1 / 0 if "/v00000002" in a[1] else list_folders(*a))
        with pytest.raises(ZeroDivisionError):  # both tables are written, the load is not committed
            ingest(spark, events, runs, store)
    assert_same_rows(rows_of_spark(clean_events(spark, store)), before)
    ingest(spark, events, runs, store)
    whole = scratch()
    ingest(spark, events, runs, whole)
    assert_same_rows(rows_of_spark(clean_events(spark, store)), rows_of_spark(clean_events(spark, whole)))


def test_incremental_steps_with_restarts_equal_one_pass(spark, odd):
    events, files = events_in(spark, odd), table_in(spark, odd, "ntuple_files")
    state = scratch()
    total = arrival_order(events, files).count()
    steps = 0
    # Each call is an independent run that resumes from the committed state.
    while process_next_files(spark, events, files, state, max(1, total // 5)) > 0:
        steps += 1
    assert steps >= 5
    assert process_next_files(spark, events, files, state, 10) == 0
    assert_same_rows(rows_of_spark(stored_histogram(spark, state)), rows_of_spark(rate_comparison_table(events)))


def test_rows_that_arrive_for_a_processed_file_count_once(spark, odd):
    events, files, state = events_in(spark, odd), table_in(spark, odd, "ntuple_files"), scratch()
    ids = [r.file_id for r in events.select("file_id").distinct().orderBy("file_id").limit(3).collect()]
    early = events.where(~F.col("file_id").isin(ids) | (F.col("event_id") % 2 == 0))
    for rows in (early, events, early):
        while process_next_files(spark, rows, files, state, 500) > 0:
            pass
        assert_same_rows(rows_of_spark(stored_histogram(spark, state)), rows_of_spark(rate_comparison_table(rows)))


def test_merging_stored_histograms_does_not_read_events(spark, odd):
    store = f"{scratch()}/runs"
    first = rows_of_spark(merge_run_histograms(spark, odd, store))
    again = merge_run_histograms(spark, odd, store)
    assert not any("rp_events" in file for file in again.inputFiles())
    assert_same_rows(rows_of_spark(again), first)


def test_upsert_replaces_only_the_reprocessed_run(spark, odd):
    events = events_in(spark, odd)
    store = scratch()
    upsert_run_histograms(events, store)
    before = rows_of_spark(read_run_histograms(spark, store))
    run = events.where(F.col("event_info_.run_no") == 10409)
    # Reprocessing with only half of the run's rows replaces that run's histogram.
    upsert_run_histograms(run.where(F.col("event_id") % 2 == 0), store)
    after = read_run_histograms(spark, store)
    others_after = rows_of_spark(after.where(F.col("run_no").isNull() | (F.col("run_no") != 10409)))
    others_before = [r for r in before if r[0] != 10409]
    assert_same_rows(others_after, others_before)
    half = after.where(F.col("run_no") == 10409).agg(F.sum("all_events")).first()[0]
    full = sum(r[5] for r in before if r[0] == 10409)
    assert 0 < half < full
    upsert_run_histograms(run, store)
    assert_same_rows(rows_of_spark(read_run_histograms(spark, store)), before)


def test_upsert_empties_a_run_without_selected_events(spark, odd):
    events, store = events_in(spark, odd), scratch()
    upsert_run_histograms(events, store)
    before = rows_of_spark(read_run_histograms(spark, store))
    run = events.where(F.col("event_info_.run_no") == 10409)
    upsert_run_histograms(run.withColumn("track_rp_5_", F.lit(None).cast(run.schema["track_rp_5_"].dataType))
                          .withColumn("track_rp_25_", F.lit(None).cast(run.schema["track_rp_25_"].dataType)), store)
    assert_same_rows(rows_of_spark(read_run_histograms(spark, store)), [r for r in before if r[0] != 10409])


def test_interrupted_step_is_redone(spark, odd):
    events, files = events_in(spark, odd), table_in(spark, odd, "ntuple_files")
    state = scratch()
    assert process_next_files(spark, events, files, state, 5) == 5
    # A step that died after listing its files but before its histogram
    # committed leaves a version folder without a histogram.
    spark.createDataFrame([(999999, None)], "file_id bigint, arrival timestamp").write.parquet(
        f"{state}/v00000002-interrupted/files"
    )
    while process_next_files(spark, events, files, state, 7) > 0:
        pass
    assert_same_rows(rows_of_spark(stored_histogram(spark, state)), rows_of_spark(rate_comparison_table(events)))


def test_distilled_table_is_published(spark, odd):
    from diffract.plans.analysis import distill_events

    table = distill_events(spark, odd, view="distilled_for_test")
    assert spark.table("distilled_for_test").count() == table.count() > 0
