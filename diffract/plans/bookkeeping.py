"""Stored tables kept up to date: the clean event table, incremental and per-run histograms.

Each job either writes new, complete tables next to the old ones and treats
a table as committed only once Spark has written its ``_SUCCESS`` marker, or
replaces whole partitions with idempotent results, so a job interrupted at
any point is completed by running it again.  Nothing is removed beyond the
partitions being replaced.

* :func:`ingest` -- validate raw rows, quarantine the bad ones with a reason,
  keep one row per event and upsert by ``event_id`` into a table partitioned
  by run, writing only the runs a load touches.
* :func:`process_next_files` -- fold the next ntuple files, in order of
  arrival, into a stored rate histogram; the processed-file ledger and the
  histogram are committed together.
* :func:`upsert_run_histograms` -- per-run rate histograms in a table
  partitioned by run, replacing exactly the runs being reprocessed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from diffract.config import ALL_POTS, pot_column
from diffract.operators.histograms import HISTOGRAM_COLUMNS, dense_counts, fill_by
from diffract.operators.kinematics import reconstruct
from diffract.operators.lookup import bounded_broadcast
from diffract.operators.selection import distill
from diffract.plans.common import RATE_AXIS, cut1_flag
from diffract.plans.rates import rate_comparison_table
from diffract.plans.sql_statements import (
    FLAGGED_CTE,
    dense_histogram_sql,
    distilled_cte,
    flagged_cte,
    keyed_histogram_sql,
    kinematics_cte,
)
from diffract.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, events_in, table_in
from diffract.sources.sinks import fresh_folder, is_committed, is_folder, list_folders

# ---------------------------------------------------------------- versions


def _versions(spark: SparkSession, root: str, marker: str) -> list[tuple[int, str]]:
    """Committed versions ``(number, folder)`` below ``root``, oldest first.

    A version folder is named ``v<number>-<unique>``; it counts once its
    ``marker`` table has been committed.
    """
    out = []
    for name in list_folders(spark, root):
        if not name.startswith("v") or "-" not in name:
            continue
        number = name[1:].split("-", 1)[0]
        if number.isdigit() and is_committed(spark, f"{root}/{name}/{marker}"):
            out.append((int(number), f"{root}/{name}"))
    return sorted(out)


def _new_version(root: str, number: int) -> str:
    return f"{root}/v{number:08d}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- ingest

BAD_REASONS = ("no_event_info", "no_timestamp", "unknown_run")


def split_bad_rows(events: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows, and bad rows with a ``reason``: no event info, no time, unknown run."""
    known = bounded_broadcast(runs.select(F.col("run_no").alias("known_run")).distinct())
    tagged = events.join(known, F.col("event_info_.run_no") == F.col("known_run"), "left").withColumn(
        "reason",
        F.when(F.col("event_info_").isNull(), F.lit("no_event_info"))
        .when(F.col("event_info_.timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("known_run").isNull(), F.lit("unknown_run")),
    )
    good = tagged.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
    return good, bad


def one_row_per_event(rows: DataFrame) -> DataFrame:
    """Keep, for each ``event_id``, the row with the smallest ``file_id``, with the columns it has.

    Copies of an event differ at most in ``file_id``, so the choice is well
    defined.  Nearly all events have one row, so the rows are dealt out first
    and sorted once, where they are reduced.
    """
    rest = [c for c in rows.columns if c != "event_id"]
    kept = rows.repartition("event_id").groupBy("event_id").agg(F.min_by(F.struct(*rest), F.col("file_id")).alias("row"))
    return kept.select("event_id", *[F.col(f"row.{c}").alias(c) for c in rest])


def unique_events(spark: SparkSession, tables_dir: str, pots: Iterable[int] = ALL_POTS) -> DataFrame:
    """The rows that :func:`ingest_events` keeps, with the given pots only and without storing them."""
    columns = ["event_id", "file_id", "event_info_", *(pot_column(p) for p in pots)]
    good, _ = split_bad_rows(events_in(spark, tables_dir), table_in(spark, tables_dir, "runs"))
    return one_row_per_event(good.select(*columns))


CLEAN_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("run_no", IntegerType())])
QUARANTINE_SCHEMA = StructType(
    EVENT_SCHEMA.fields + [StructField("reason", StringType()), StructField("run_no", IntegerType())]
)
STORED_SCHEMAS = {"clean": CLEAN_SCHEMA, "quarantine": QUARANTINE_SCHEMA}


def _one_row_per_event_by_run(rows: DataFrame) -> DataFrame:
    return one_row_per_event(rows.drop("run_no")).withColumn("run_no", F.col("event_info_.run_no"))


def _run_folders(spark: SparkSession, store: str) -> dict[int | None, str]:
    """The load folder that holds the present rows of each run; as many entries as runs."""
    versions = _versions(spark, store, "runs")
    if not versions:
        return {}
    return {r.run_no: f"{store}/{r.load}" for r in spark.read.parquet(f"{versions[-1][1]}/runs").collect()}


def _stored(spark: SparkSession, folders: dict[int | None, str], table: str) -> DataFrame:
    """Rows of the ``table`` (clean or quarantine) of the given runs."""
    found = spark.createDataFrame([], STORED_SCHEMAS[table])
    for folder in sorted(set(folders.values())):
        runs = [run for run, at in folders.items() if at == folder]
        wanted = F.col("run_no").isin([run for run in runs if run is not None])
        wanted = wanted | F.col("run_no").isNull() if None in runs else wanted
        found = found.unionByName(spark.read.schema(STORED_SCHEMAS[table]).parquet(f"{folder}/{table}").where(wanted))
    return found


def ingest(spark: SparkSession, events: DataFrame, runs: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Load raw rows into the clean event table at ``store`` and quarantine bad rows.

    Every load writes a folder of its own, partitioned by run.  It holds, for
    each run that the load touches, the stored and the new rows together: good
    ones reduced to one row per event, bad ones without repeats.  A last small
    table then tells which folder has each run's present rows.  Until it is
    complete, all earlier loads stay as they were, so a load that stops at
    any point loses nothing and can be repeated; loading the same rows again,
    or loads in any order, give the same tables.  Folders that no run refers
    to any more are left for the owner of the store to remove.

    Returns the clean and quarantine tables.
    """
    good, bad = (rows.withColumn("run_no", F.col("event_info_.run_no")) for rows in split_bad_rows(events, runs))
    versions, folders = _versions(spark, store, "runs"), _run_folders(spark, store)
    target = _new_version(store, versions[-1][0] + 1 if versions else 1)
    if folders:
        # The run list is bounded by the number of runs, not by the events.
        touched = {r[0] for r in events.select("event_info_.run_no").distinct().collect()}
        before = {run: folder for run, folder in folders.items() if run in touched}
        good, bad = (_stored(spark, before, table).unionByName(rows) for table, rows in (("clean", good), ("quarantine", bad)))
    # The hint groups rows by run, but lets a run with a large share of them go to several tasks and files.
    for table, rows in (("clean", _one_row_per_event_by_run(good)), ("quarantine", bad.distinct())):
        rows.hint("rebalance", "run_no").write.partitionBy("run_no").parquet(f"{target}/{table}")
    written = {name.split("=")[1] for table in STORED_SCHEMAS for name in list_folders(spark, f"{target}/{table}") if "=" in name}
    load = target.rsplit("/", 1)[1]
    present = {run: folder.rsplit("/", 1)[1] for run, folder in folders.items()}
    present |= {int(run) if run.isdigit() else None: load for run in written}
    spark.createDataFrame(list(present.items()), "run_no int, load string").repartition(1).write.parquet(f"{target}/runs")
    return clean_events(spark, store), quarantine(spark, store)


def clean_events(spark: SparkSession, store: str) -> DataFrame:
    """The clean event table of ``store`` (one row per event)."""
    return _stored(spark, _run_folders(spark, store), "clean").select(*EVENT_COLUMNS)


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Quarantined rows of ``store`` with the reason they were rejected."""
    return _stored(spark, _run_folders(spark, store), "quarantine").select(*EVENT_COLUMNS, "reason")


def ingest_events(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Clean event table of a table folder: bad rows quarantined, one row per event."""
    store = store or fresh_folder(spark, "clean_events")
    clean, _ = ingest(spark, events_in(spark, tables_dir), table_in(spark, tables_dir, "runs"), store)
    return clean


def rate_comparison_unique_events(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rate comparison over the clean event table: each physical event counted once."""
    return rate_comparison_table(ingest_events(spark, tables_dir, store))


# ---------------------------------------------------------------- incremental

LEDGER_SCHEMA = "file_id bigint, arrival timestamp, rows bigint, version bigint"
COUNTS_SCHEMA = "file_id bigint, version bigint, bin bigint, all_events bigint, cut1_events bigint"
SERIES = ("all_events", "cut1_events")


def arrival_order(events: DataFrame, files: DataFrame) -> DataFrame:
    """Every file to process with its first arrival time (NULL: unknown, last).

    Files that hold events but were never registered are included with a
    NULL arrival, so that every event row is eventually counted.
    """
    seen = events.select("file_id").distinct()
    return registered_files(files).join(seen, "file_id", "full_outer").select("file_id", "arrival")


def registered_files(files: DataFrame) -> DataFrame:
    """Registered files with their first arrival time."""
    return files.groupBy("file_id").agg(F.min("arrived_at").alias("arrival"))


def _pending_files(events: DataFrame, files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """``file_id, arrival`` of the files to process, from the cheapest source that has any.

    Registered files that were never processed come first, from the small
    registry alone.  Only when none is left are the rows of every file
    counted, one column of the events, to find files that were never
    registered and files that have gained or lost rows since.
    """
    registered = registered_files(files)
    if ledger is None:
        pending = registered
    else:
        pending = registered.join(ledger, "file_id", "left_anti")
    if not pending.isEmpty():
        return pending
    pending = events.groupBy("file_id").agg(F.count("*").alias("found")).join(registered, "file_id", "left")
    if ledger is not None:
        known = ledger.select("file_id", "rows")
        pending = pending.join(known, "file_id", "full").where("coalesce(found, 0) <> coalesce(rows, 0)")
    return pending.select("file_id", "arrival")


def _file_counts(events: DataFrame, version: int) -> DataFrame:
    """Counts of distilled events per file and slot of the rate axis, as :data:`COUNTS_SCHEMA`."""
    slots = reconstruct(distill(events)).select(
        "file_id", F.lit(version).cast("long").alias("version"), F.expr(RATE_AXIS.bin_sql("timestamp")).alias("bin"), cut1_flag().alias("cut1")
    )
    return slots.groupBy("file_id", "version", "bin").agg(
        F.count("*").alias("all_events"), F.count_if("cut1").alias("cut1_events")
    )


def process_next_files(
    spark: SparkSession, events: DataFrame, files: DataFrame, state: str, max_files: int
) -> int:
    """Fold the next ``max_files`` files into the stored histogram.

    Registered files are taken in order of first arrival (then file id);
    files found in the events but never registered come last, and so do
    processed files whose number of rows has changed.  Those are counted
    anew: their new counts are added and the old ones taken off, so that
    rows which arrive late count once.

    One new version folder takes the counts of the step's files, the ledger
    of all processed files with the rows each had, and the updated
    histogram.  It commits when its histogram is complete, so a step
    interrupted before that is simply redone.  Returns the number of files
    processed (0 when none are left).
    """
    versions = _versions(spark, state, "histogram")
    number = versions[-1][0] + 1 if versions else 1
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{versions[-1][1]}/ledger") if versions else None
    batch = _pending_files(events, files, ledger).orderBy(F.col("arrival").asc_nulls_last(), "file_id").limit(max_files)
    # At most max_files ids: as a literal IN list the filter reaches the
    # Parquet reader, which skips row groups (and partitions) of other files.
    file_ids = [r.file_id for r in batch.select("file_id").collect()]
    if not file_ids:
        return 0
    in_batch = F.col("file_id").isin(file_ids)
    target = _new_version(state, number)
    rows = events.where(in_batch)
    _file_counts(rows, number).write.parquet(f"{target}/counts")
    arrivals = registered_files(files.where(in_batch))
    done = spark.createDataFrame([(i,) for i in file_ids], "file_id bigint").join(arrivals, "file_id", "left")
    done = done.join(rows.groupBy("file_id").agg(F.count("*").alias("rows")), "file_id", "left").select(
        "file_id", "arrival", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(number).cast("long").alias("version")
    )
    done.unionByName(ledger.where(~in_batch) if versions else done.limit(0)).write.parquet(f"{target}/ledger")

    changes = spark.read.schema(COUNTS_SCHEMA).parquet(f"{target}/counts").select("bin", *SERIES)
    if versions:
        changes = changes.unionByName(spark.read.parquet(f"{versions[-1][1]}/histogram").select("bin", *SERIES))
        again = [(r.file_id, r.version) for r in ledger.where(in_batch).select("file_id", "version").collect()]
        if again:
            counted = {version for _, version in again}
            old = spark.read.schema(COUNTS_SCHEMA).parquet(*(f"{folder}/counts" for n, folder in versions if n in counted))
            old = old.join(F.broadcast(spark.createDataFrame(again, "file_id bigint, version bigint")), ["file_id", "version"])
            changes = changes.unionByName(old.select("bin", *((-F.col(c)).alias(c) for c in SERIES)))
    totals = changes.groupBy("bin").agg(*(F.sum(c).alias(c) for c in SERIES))
    dense_counts(totals, RATE_AXIS, SERIES).repartition(1).write.parquet(f"{target}/histogram")
    return len(file_ids)


def stored_histogram(spark: SparkSession, state: str) -> DataFrame:
    """The latest committed cumulative histogram of an incremental state folder."""
    versions = _versions(spark, state, "histogram")
    if not versions:
        raise FileNotFoundError(f"no committed histogram in {state}")
    return spark.read.parquet(f"{versions[-1][1]}/histogram").select(
        *HISTOGRAM_COLUMNS, "all_events", "cut1_events"
    )


def rate_comparison_incremental(
    spark: SparkSession, tables_dir: str, state: str | None = None, files_per_step: int = 1000
) -> DataFrame:
    """Process all ntuple files in resumable steps of ``files_per_step``; return the stored histogram.

    Each step is an independent run that reads the committed state, so
    stopping between (or during) steps and calling again resumes without
    losing or double counting files.
    """
    state = state or fresh_folder(spark, "rate_incremental")
    events = events_in(spark, tables_dir)
    files = table_in(spark, tables_dir, "ntuple_files")
    while process_next_files(spark, events, files, state, files_per_step) > 0:
        pass
    return stored_histogram(spark, state)


# ---------------------------------------------------------------- per-run upsert


def run_histograms(events: DataFrame) -> DataFrame:
    """Dense per-run rate histograms (all events and cut 1) of the runs in ``events``."""
    kin = reconstruct(distill(events))
    return fill_by(
        kin, ["run_no"], F.col("timestamp"), RATE_AXIS, {"all_events": None, "cut1_events": cut1_flag()}
    )


def upsert_run_histograms(events: DataFrame, store: str) -> None:
    """Replace the stored histograms of exactly the runs present in ``events``.

    The table is partitioned by run; dynamic partition overwrite rewrites
    the partitions of the runs written and leaves all others untouched.  The
    events given must hold all rows of each run they touch.  Every run also
    gets a row without a slot, so that the old histogram of a run goes even
    if none of its events passes the selection any more.
    """
    touched = events.select(F.col("event_info_.run_no").alias("run_no")).distinct()
    (
        run_histograms(events)
        .unionByName(touched, allowMissingColumns=True)
        .hint("rebalance", "run_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_no")
        .parquet(store)
    )


def read_run_histograms(spark: SparkSession, store: str) -> DataFrame:
    """The stored per-run histograms, without the rows that only mark a run as processed."""
    return spark.read.parquet(store).where("slot IS NOT NULL").select(
        F.col("run_no").cast("int").alias("run_no"), *HISTOGRAM_COLUMNS, "all_events", "cut1_events"
    )


def rate_histogram_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per-run rate histograms of all runs, stored partitioned by run; returns the stored table."""
    store = store or fresh_folder(spark, "run_histograms")
    upsert_run_histograms(events_in(spark, tables_dir), store)
    return read_run_histograms(spark, store)


def merge_run_histograms(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add the stored per-run histograms of each dataset into one histogram per dataset.

    A ``store`` that is there is read as it is, without a look at the events;
    otherwise the histograms of all runs are stored first.
    """
    if store and is_folder(spark, store):
        per_run = read_run_histograms(spark, store)
    else:
        per_run = rate_histogram_upsert(spark, tables_dir, store)
    runs = table_in(spark, tables_dir, "runs").select("run_no", "dataset")
    joined = per_run.join(bounded_broadcast(runs), "run_no", "left")
    return joined.groupBy("dataset", *HISTOGRAM_COLUMNS).agg(
        F.sum("all_events").cast("long").alias("all_events"), F.sum("cut1_events").cast("long").alias("cut1_events")
    )


# ------------------------------------------------------------------ the same results in plain SQL

CLEAN_EVENTS_CTE = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_id) AS rn FROM rp_events
    WHERE event_info_ IS NOT NULL AND event_info_."timestamp" IS NOT NULL
      AND event_info_.run_no IN (SELECT run_no FROM runs)
  ) WHERE rn = 1
)"""

INGEST_EVENTS_SQL = (
    "WITH" + CLEAN_EVENTS_CTE + "\nSELECT event_id, file_id, event_info_, trigger_data_, "
    + ", ".join(f"track_rp_{p}_" for p in ALL_POTS)
    + " FROM clean"
)

RATE_COMPARISON_UNIQUE_EVENTS_SQL = (
    "WITH"
    + CLEAN_EVENTS_CTE
    + ","
    + distilled_cte(source="clean")
    + ","
    + kinematics_cte("distilled")
    + ","
    + flagged_cte("kin")
    + ","
    + dense_histogram_sql('"timestamp"', 10601, 20899.5, 31500.5, "flagged", {"all_events": "true", "cut1_events": "cut1"})
)

RATE_HISTOGRAM_UPSERT_SQL = (
    "WITH"
    + FLAGGED_CTE
    + ","
    + keyed_histogram_sql(
        "flagged", ["run_no"], '"timestamp"', 10601, 20899.5, 31500.5, {"all_events": "true", "cut1_events": "cut1"}
    )
    + "\nSELECT * FROM h"
)

MERGE_RUN_HISTOGRAMS_SQL = (
    "WITH"
    + FLAGGED_CTE
    + ","
    + keyed_histogram_sql(
        "flagged", ["run_no"], '"timestamp"', 10601, 20899.5, 31500.5, {"all_events": "true", "cut1_events": "cut1"}
    )
    + """
SELECT r.dataset, h.slot, h.bin, h.low, h.high,
  CAST(sum(h.all_events) AS BIGINT) AS all_events, CAST(sum(h.cut1_events) AS BIGINT) AS cut1_events
FROM h LEFT JOIN runs r ON h.run_no = r.run_no
GROUP BY r.dataset, h.slot, h.bin, h.low, h.high"""
)
