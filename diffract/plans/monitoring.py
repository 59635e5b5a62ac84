"""Data-quality and detector-health monitoring of the raw event rows and file registry.

Every job is a keyed aggregate.  Distinct counts are done as two-level
aggregations (first by the key and the counted value, then by the key), so
each level is pre-aggregated per task and no group is ever collected whole
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.config import ALL_POTS, pot_column
from diffract.operators.lookup import bounded_broadcast
from diffract.operators.cuts import standard_cuts
from diffract.operators.kinematics import reconstruct
from diffract.operators.selection import distilled_condition, select_diagonal
from diffract.plans.cut_studies import CUT_FLOW_PER_RUN_SQL, cut_flow_table
from diffract.plans.sql_statements import STAGED_FLAGGED_CTE
from diffract.sources.events import events_in, table_in

def _run() -> Column:
    """Run number of a raw event row (NULL when the event info is missing)."""
    return F.col("event_info_.run_no")


def pot_rows(events: DataFrame, fields: tuple[str, ...] = ("valid",), pots: tuple[int, ...] = ALL_POTS) -> DataFrame:
    """One row per event row and pot: ``run_no``, ``pot_id`` and the pot's fields.

    A NULL pot struct gives NULL fields.
    """
    arr = F.array(
        *[
            F.struct(F.lit(p).alias("pot_id"), *[F.col(f"{pot_column(p)}.{f}").alias(f) for f in fields])
            for p in pots
        ]
    )
    return events.select(_run().alias("run_no"), F.inline(arr))


def pot_validity_table(events: DataFrame) -> DataFrame:
    """Per run and pot: rows, valid true/false/NULL counts and the valid fraction."""
    v = F.col("valid")
    counted = pot_rows(events).groupBy("run_no", "pot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v).alias("valid_true"),
        F.count_if(~v).alias("valid_false"),
        F.count_if(v.isNull()).alias("valid_null"),
    )
    return counted.withColumn("valid_fraction", F.col("valid_true") / F.col("rows"))


def pot_validity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pot reports a valid track, per run."""
    return pot_validity_table(events_in(spark, tables_dir))


def pot_alignment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and pot, mean and sample spread of valid hit positions."""
    rows = pot_rows(events_in(spark, tables_dir), ("valid", "x", "y")).where(F.col("valid"))
    x = F.when(~F.isnan("x"), F.col("x"))
    y = F.when(~F.isnan("y"), F.col("y"))
    return rows.groupBy("run_no", "pot_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(x).alias("n_x"),
        F.avg(x).alias("mean_x"),
        F.stddev_samp(x).alias("std_x"),
        F.count(y).alias("n_y"),
        F.avg(y).alias("mean_y"),
        F.stddev_samp(y).alias("std_y"),
    )


def _any(conds: list[Column]) -> Column:
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


DEFECTS = ("no_event_info", "no_timestamp", "daq_error", "pot_missing", "valid_null", "bad_hit")


def defect_flags() -> dict[str, Column]:
    """Boolean defect tests of one raw event row."""
    tracks = [pot_column(p) for p in ALL_POTS]

    def bad(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    return {
        "no_event_info": F.col("event_info_").isNull(),
        "no_timestamp": F.col("event_info_").isNotNull() & F.col("event_info_.timestamp").isNull(),
        "daq_error": F.coalesce(F.col("event_info_.daq_error") != 0, F.lit(False)),
        "pot_missing": _any([F.col(t).isNull() for t in tracks]),
        "valid_null": _any([F.col(t).isNotNull() & F.col(f"{t}.valid").isNull() for t in tracks]),
        "bad_hit": _any([F.col(f"{t}.valid") & (bad(f"{t}.x") | bad(f"{t}.y")) for t in tracks]),
    }


def event_defect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, raw rows with each kind of defect; all six defects listed."""
    flags = defect_flags()
    counts = events_in(spark, tables_dir).groupBy(_run().alias("run_no")).agg(
        *[F.count_if(F.coalesce(flags[d], F.lit(False))).alias(d) for d in DEFECTS]
    )
    arr = F.array(*[F.struct(F.lit(d).alias("defect"), F.col(d).alias("rows")) for d in DEFECTS])
    return counts.select("run_no", F.inline(arr))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stored more than once: copies, files holding them, copies within a file."""
    per_file = events_in(spark, tables_dir).groupBy("event_id", "file_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(_run()).alias("run_no")
    )
    per_event = per_file.groupBy("event_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"), F.min("run_no").alias("run_no")
    )
    return per_event.where(F.col("copies") > 1).select(
        "event_id", "copies", "files", (F.col("copies") - F.col("files")).alias("same_file_copies"), "run_no"
    )


def late_file_report(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 86400) -> DataFrame:
    """Files first registered more than ``max_lag_seconds`` after their run ended."""
    files = table_in(spark, tables_dir, "ntuple_files")
    runs = table_in(spark, tables_dir, "runs").select("run_no", "end_time")
    first = files.where(F.col("arrived_at").isNotNull()).groupBy("file_id").agg(
        F.min("run_no").alias("run_no"), F.min("arrived_at").alias("first_arrived_at")
    )
    joined = first.join(bounded_broadcast(runs), "run_no")
    lag = F.floor((F.unix_micros("first_arrived_at") - F.unix_micros("end_time")) / F.lit(1_000_000)).cast("long")
    return joined.select("file_id", "run_no", "end_time", "first_arrived_at", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > max_lag_seconds
    )


def file_event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against found events per file: ok, mismatch, empty or unregistered."""
    files = table_in(spark, tables_dir, "ntuple_files").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("n_events").alias("declared_min"),
        F.max("n_events").alias("declared_max"),
        F.min("run_no").alias("file_run"),
    )
    per_event = events_in(spark, tables_dir).groupBy("file_id", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(_run()).alias("run_no")
    )
    found = per_event.groupBy("file_id").agg(
        F.sum("n").alias("rows"), F.count("event_id").alias("distinct_events"), F.min("run_no").alias("event_run")
    )
    both = files.join(found, "file_id", "full_outer")
    regs = F.coalesce(F.col("registrations"), F.lit(0)).cast("long")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_events"), F.lit(0)).cast("long")
    status = (
        F.when(regs == 0, F.lit("unregistered"))
        .when(rows == 0, F.lit("empty"))
        .when((F.col("declared_min") == F.col("declared_max")) & (F.col("declared_min") == distinct), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "file_id",
        F.coalesce(F.col("file_run"), F.col("event_run")).alias("run_no"),
        regs.alias("registrations"),
        "declared_min",
        "declared_max",
        rows.alias("rows"),
        distinct.alias("distinct_events"),
        status.alias("status"),
    )


def distinct_events_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per run, exact rows and an approximate distinct event count (HyperLogLog++)."""
    return events_in(spark, tables_dir).groupBy(_run().alias("run_no")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("event_id", rsd).alias("distinct_events")
    )


def run_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the span of raw event times and how many of its seconds hold events."""
    ts = F.col("event_info_.timestamp")
    per_second = events_in(spark, tables_dir).groupBy(_run().alias("run_no"), ts.alias("ts")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_run = per_second.groupBy("run_no").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("ts").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_time_rows"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.count("ts").alias("distinct_seconds"),
    )
    return per_run.select(
        "run_no",
        F.col("rows").cast("long").alias("rows"),
        F.col("null_time_rows").cast("long").alias("null_time_rows"),
        "first_time",
        "last_time",
        "distinct_seconds",
        (F.col("last_time") - F.col("first_time") + 1 - F.col("distinct_seconds")).alias("empty_seconds"),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: dataset, fill, duration and yields through the selection."""
    runs = table_in(spark, tables_dir, "runs")
    flow = cut_flow_table(events_in(spark, tables_dir)).select("run_no", "raw_rows", "distilled", "cut127")
    duration = (
        F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000)).cast("long")
    )
    joined = runs.join(flow, "run_no", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_no",
        "dataset",
        "fill_no",
        duration.alias("duration_s"),
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("distilled", zero).alias("distilled"),
        F.coalesce("cut127", zero).alias("cut127"),
    ).withColumn(
        "elastic_rate", F.when(F.col("duration_s") > 0, F.col("cut127") / F.col("duration_s"))
    )


def bunch_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and bunch crossing: raw rows, distilled rows and elastic candidates.

    Bunches are filled very unevenly, so a few (run, bunch) keys hold most of
    the rows; the counts are conditional sums of one partially aggregated
    ``groupBy``, so each task sends one row per key it saw whatever the skew.
    """
    staged = standard_cuts(reconstruct(select_diagonal(events_in(spark, tables_dir))))
    kept = F.coalesce(distilled_condition(), F.lit(False))
    return staged.groupBy(
        _run().alias("run_no"), F.col("trigger_data_.bunch_num").alias("bunch_num")
    ).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("distilled"),
        F.count_if(kept & F.col("cut1") & F.col("cut2") & F.col("cut7")).alias("elastic"),
    )


# ------------------------------------------------------------------ the same results in plain SQL

_POT_ROWS = "\n  UNION ALL ".join(
    f"SELECT event_info_.run_no AS run_no, {p} AS pot_id, track_rp_{p}_.valid AS valid, "
    f"track_rp_{p}_.x AS x, track_rp_{p}_.y AS y FROM rp_events"
    for p in ALL_POTS
)

POT_VALIDITY_RATES_SQL = f"""
WITH pots AS (
  {_POT_ROWS}
)
SELECT run_no, CAST(pot_id AS INTEGER) AS pot_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_true,
  CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS valid_false,
  CAST(count(*) FILTER (WHERE valid IS NULL) AS BIGINT) AS valid_null,
  count(*) FILTER (WHERE valid) / count(*) AS valid_fraction
FROM pots GROUP BY run_no, pot_id"""

POT_ALIGNMENT_STATS_SQL = f"""
WITH pots AS (
  {_POT_ROWS}
), v AS (
  SELECT run_no, pot_id, CASE WHEN NOT isnan(x) THEN x END AS x, CASE WHEN NOT isnan(y) THEN y END AS y
  FROM pots WHERE valid
)
SELECT run_no, CAST(pot_id AS INTEGER) AS pot_id, CAST(count(*) AS BIGINT) AS n_valid,
  CAST(count(x) AS BIGINT) AS n_x, avg(x) AS mean_x, stddev_samp(x) AS std_x,
  CAST(count(y) AS BIGINT) AS n_y, avg(y) AS mean_y, stddev_samp(y) AS std_y
FROM v GROUP BY run_no, pot_id"""

_ANY_POT_NULL = " OR ".join(f"track_rp_{p}_ IS NULL" for p in ALL_POTS)
_ANY_VALID_NULL = " OR ".join(f"(track_rp_{p}_ IS NOT NULL AND track_rp_{p}_.valid IS NULL)" for p in ALL_POTS)
_ANY_BAD_HIT = " OR ".join(
    f"coalesce(track_rp_{p}_.valid AND (track_rp_{p}_.x IS NULL OR isnan(track_rp_{p}_.x) "
    f"OR track_rp_{p}_.y IS NULL OR isnan(track_rp_{p}_.y)), false)"
    for p in ALL_POTS
)

EVENT_DEFECT_COUNTS_SQL = f"""
WITH c AS (
  SELECT event_info_.run_no AS run_no,
    count(*) FILTER (WHERE event_info_ IS NULL) AS no_event_info,
    count(*) FILTER (WHERE event_info_ IS NOT NULL AND event_info_."timestamp" IS NULL) AS no_timestamp,
    count(*) FILTER (WHERE coalesce(event_info_.daq_error <> 0, false)) AS daq_error,
    count(*) FILTER (WHERE {_ANY_POT_NULL}) AS pot_missing,
    count(*) FILTER (WHERE {_ANY_VALID_NULL}) AS valid_null,
    count(*) FILTER (WHERE {_ANY_BAD_HIT}) AS bad_hit
  FROM rp_events GROUP BY event_info_.run_no
)
""" + "\nUNION ALL\n".join(
    f"SELECT run_no, '{d}' AS defect, CAST({d} AS BIGINT) AS rows FROM c" for d in DEFECTS
)

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
  CAST(count(*) - count(DISTINCT file_id) AS BIGINT) AS same_file_copies, min(event_info_.run_no) AS run_no
FROM rp_events GROUP BY event_id HAVING count(*) > 1"""

LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT file_id, min(run_no) AS run_no, min(arrived_at) AS first_arrived_at
  FROM ntuple_files WHERE arrived_at IS NOT NULL GROUP BY file_id
), j AS (
  SELECT f.file_id, f.run_no, r.end_time, f.first_arrived_at,
    CAST(floor((epoch_us(f.first_arrived_at) - epoch_us(r.end_time)) / 1000000) AS BIGINT) AS lag_seconds
  FROM f JOIN runs r ON f.run_no = r.run_no
)
SELECT * FROM j WHERE lag_seconds > 86400"""

FILE_EVENT_RECONCILIATION_SQL = """
WITH f AS (
  SELECT file_id, count(*) AS registrations, min(n_events) AS declared_min, max(n_events) AS declared_max,
    min(run_no) AS file_run
  FROM ntuple_files GROUP BY file_id
), e AS (
  SELECT file_id, count(*) AS rows, count(DISTINCT event_id) AS distinct_events, min(event_info_.run_no) AS event_run
  FROM rp_events GROUP BY file_id
), j AS (
  SELECT coalesce(f.file_id, e.file_id) AS file_id, coalesce(f.file_run, e.event_run) AS run_no,
    CAST(coalesce(f.registrations, 0) AS BIGINT) AS registrations, f.declared_min, f.declared_max,
    CAST(coalesce(e.rows, 0) AS BIGINT) AS rows, CAST(coalesce(e.distinct_events, 0) AS BIGINT) AS distinct_events
  FROM f FULL OUTER JOIN e ON f.file_id = e.file_id
)
SELECT *, CASE WHEN registrations = 0 THEN 'unregistered' WHEN rows = 0 THEN 'empty'
  WHEN declared_min = declared_max AND declared_min = distinct_events THEN 'ok' ELSE 'mismatch' END AS status
FROM j"""

RUN_TIME_COVERAGE_SQL = """
SELECT event_info_.run_no AS run_no, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE event_info_."timestamp" IS NULL) AS BIGINT) AS null_time_rows,
  min(event_info_."timestamp") AS first_time, max(event_info_."timestamp") AS last_time,
  CAST(count(DISTINCT event_info_."timestamp") AS BIGINT) AS distinct_seconds,
  max(event_info_."timestamp") - min(event_info_."timestamp") + 1 - count(DISTINCT event_info_."timestamp")
    AS empty_seconds
FROM rp_events GROUP BY event_info_.run_no"""

DISTINCT_EVENTS_EXACT_SQL = """
SELECT event_info_.run_no AS run_no, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events
FROM rp_events GROUP BY event_info_.run_no"""

RUN_SUMMARY_SQL = (
    CUT_FLOW_PER_RUN_SQL.replace("\nSELECT run_no,\n  CAST(count(*) AS BIGINT) AS raw_rows,", ",\nflow AS (SELECT run_no,\n  CAST(count(*) AS BIGINT) AS raw_rows,", 1)
    + """)
SELECT r.run_no, r.dataset, r.fill_no,
  CAST(floor((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000) AS BIGINT) AS duration_s,
  coalesce(f.raw_rows, 0) AS raw_rows, coalesce(f.distilled, 0) AS distilled, coalesce(f.cut127, 0) AS cut127,
  CASE WHEN floor((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000) > 0
       THEN coalesce(f.cut127, 0) / CAST(floor((epoch_us(r.end_time) - epoch_us(r.start_time)) / 1000000) AS BIGINT)
  END AS elastic_rate
FROM runs r LEFT JOIN flow f ON r.run_no = f.run_no"""
)

BUNCH_RATES_SQL = (
    "WITH"
    + STAGED_FLAGGED_CTE
    + """
SELECT run_no, trigger_data_.bunch_num AS bunch_num, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE left_ok AND right_ok AND coincident) AS BIGINT) AS distilled,
  CAST(count(*) FILTER (WHERE left_ok AND right_ok AND coincident AND cut1 AND cut2 AND cut7) AS BIGINT)
    AS elastic
FROM sflag GROUP BY run_no, trigger_data_.bunch_num"""
)
