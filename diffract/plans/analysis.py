"""Event-level jobs: scan, select, distill, reconstruct, flag and select elastic events.

All of them are narrow: one scan, projections and filters fused into one
stage, and (for the stored tables) one write.  Aggregating jobs here use a
single global or keyed aggregate with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.config import DEFAULT_DIAGONAL, ROLES, STANDARD_CUTS, TIME_ORIGIN, diagonal_pots, pot_column
from diffract.operators.cuts import attach_cuts
from diffract.operators.kinematics import KINEMATICS_COLUMNS, reconstruct, single_arm
from diffract.operators.selection import (
    arm_roles,
    coincidence,
    distill,
    distilled_condition,
    preview,
    rebase_time as rebase,
    select_diagonal as rename_pots,
    valid_count,
)
from diffract.plans.common import cut1_flag, elastic_flag, flagged, kinematics
from diffract.plans.sql_statements import (
    DISTILLED_CTE,
    FLAGGED_CTE,
    KINEMATICS_CTE,
    STAGED_FLAGGED_CTE,
    distilled_cte,
    kinematics_cte,
)
from diffract.sources.events import events_in
from diffract.sources.sinks import fresh_folder, publish_view, write_and_read


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw event rows with their declared nested schema, copies included."""
    return events_in(spark, tables_dir)


def select_diagonal(spark: SparkSession, tables_dir: str, diagonal: str = DEFAULT_DIAGONAL) -> DataFrame:
    """Every event row with the six pots of ``diagonal`` under their role names."""
    renamed = rename_pots(events_in(spark, tables_dir), diagonal)
    return renamed.select("event_id", "file_id", "event_info_", *ROLES)


def require_arm_hits(spark: SparkSession, tables_dir: str, at_least: int = 2) -> DataFrame:
    """Rows with at least two valid pots of three in each arm, with the counts."""
    df = rename_pots(events_in(spark, tables_dir)).select(
        "event_id",
        "file_id",
        valid_count(arm_roles("L")).alias("n_left"),
        valid_count(arm_roles("R")).alias("n_right"),
    )
    return df.where((F.col("n_left") >= at_least) & (F.col("n_right") >= at_least))


def require_coincidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose four reconstruction pots all have a valid track."""
    df = rename_pots(events_in(spark, tables_dir))
    return df.where(coincidence()).select("event_id", "file_id", F.col("event_info_.run_no").alias("run_no"))


def rebase_time(spark: SparkSession, tables_dir: str, origin: int = TIME_ORIGIN) -> DataFrame:
    """Raw and rebased event time of every row."""
    df = rebase(events_in(spark, tables_dir), origin)
    return df.select("event_id", "file_id", F.col("event_info_.timestamp").alias("raw_timestamp"), "timestamp")


def distill_events(
    spark: SparkSession, tables_dir: str, output: str | None = None, view: str = "distilled"
) -> DataFrame:
    """Write the distilled table and publish it as a view for repeated passes.

    The stored table, not the plan, backs the view: later passes read the
    small distilled table instead of rescanning and refiltering the events.
    """
    table = write_and_read(distill(events_in(spark, tables_dir)), output or fresh_folder(spark, "distilled"))
    return publish_view(table, view)


def reconstruct_kinematics(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the kinematics table: 17 reconstructed values per distilled row."""
    kin = kinematics(spark, tables_dir).select("event_id", "run_no", "timestamp", *KINEMATICS_COLUMNS)
    return write_and_read(kin, output or fresh_folder(spark, "kinematics"))


def flag_standard_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals and pass flags of cuts 1, 2 and 7 for every distilled row."""
    return flagged(spark, tables_dir).select(
        "event_id", "run_no", "timestamp", "r1", "r2", "r7", "cut1", "cut2", "cut7"
    )


def cut_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of cuts 1, 2 and 7 for every distilled row, to judge them again without reconstructing."""
    attached = attach_cuts(kinematics(spark, tables_dir))
    records = [F.col(f"cut{c.cut_id}_record").alias(f"cut{c.cut_id}") for c in STANDARD_CUTS]
    return attached.select("event_id", "run_no", "timestamp", *records)


def elastic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distilled rows passing cuts 1, 2 and 7, with all kinematics columns."""
    return flagged(spark, tables_dir).where(elastic_flag())


def select_elastic_events(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the elastic candidates with their main kinematics."""
    sel = elastic_events(spark, tables_dir).select(
        "event_id", "run_no", "event_no", "timestamp", "double_th_x", "double_th_y", "th", "phi", "t"
    )
    return write_and_read(sel, output or fresh_folder(spark, "elastic_events"))


def single_arm_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angles and vertex of each arm separately: two rows per distilled row."""
    d = single_arm(single_arm(distill(events_in(spark, tables_dir)), "L"), "R")
    arms = F.array(
        *[
            F.struct(
                F.lit(arm).alias("arm"),
                *[F.col(f"{prefix}_{k}").alias(k) for k in ("th_x", "th_y", "vtx_x", "vtx_y")],
            )
            for arm, prefix in (("L", "left"), ("R", "right"))
        ]
    )
    return d.select("event_id", F.inline(arms))


def preview_distilled(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distilled rows by event id, file id and time."""
    d = distill(events_in(spark, tables_dir)).select("event_id", "file_id", "run_no", "timestamp")
    return preview(d, n, [F.col("event_id").asc(), F.col("file_id").asc(), F.col("timestamp").asc_nulls_first()])


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage: read, distinct, distilled, reconstructed, cut 1.

    One scan; every stage is a conditional count in the same aggregate.
    """
    events = rename_pots(events_in(spark, tables_dir))
    staged = reconstruct(events.withColumn("is_distilled", F.coalesce(distilled_condition(), F.lit(False))))
    kept = F.col("is_distilled")
    return staged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.count_if(kept).alias("distilled_rows"),
        F.count_if(kept & F.col("t").isNotNull()).alias("reconstructed_rows"),
        F.count_if(kept & cut1_flag()).alias("cut1_rows"),
    )


def validity_pattern_counts(spark: SparkSession, tables_dir: str, diagonal: str = DEFAULT_DIAGONAL) -> DataFrame:
    """Rows per validity pattern of the diagonal's six pots, and whether distilling keeps it."""
    pots = diagonal_pots(diagonal)
    chars = [
        F.when(F.col(f"{pot_column(p)}.valid").isNull(), F.lit("n"))
        .when(F.col(f"{pot_column(p)}.valid"), F.lit("1"))
        .otherwise(F.lit("0"))
        for p in pots.values()
    ]
    counted = events_in(spark, tables_dir).groupBy(F.concat(*chars).alias("pattern")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    p = F.col("pattern")

    def at(i: int):
        return F.substring(p, i, 1)

    kept = (
        (at(2) == "1") & (at(3) == "1") & (at(5) == "1") & (at(6) == "1") & (at(1) != "n") & (at(4) != "n")
    )
    return counted.select("pattern", "rows", kept.alias("kept"))


# ------------------------------------------------------------------ the same results in plain SQL
# Each statement computes the same result as the job above it, over tables
# registered under their names; tests compare the two.

_TRACKS = ", ".join(f"track_rp_{p}_" for p in (4, 5, 20, 21, 24, 25, 104, 105, 120, 121, 124, 125))
_ROLE_COLUMNS = "L_1_F, L_2_N, L_2_F, R_1_F, R_2_N, R_2_F"
_KINEMATICS = (
    "left_th_x, left_th_y, left_vtx_x, left_vtx_y, right_th_x, right_th_y, right_vtx_x, right_vtx_y, "
    "double_th_x, double_th_y, double_vtx_x, double_vtx_y, th, phi, t_x, t_y, t"
)

SCAN_EVENTS_SQL = f"SELECT event_id, file_id, event_info_, trigger_data_, {_TRACKS} FROM rp_events"

SELECT_DIAGONAL_SQL = (
    "SELECT event_id, file_id, event_info_, track_rp_5_ AS L_1_F, track_rp_21_ AS L_2_N, "
    "track_rp_25_ AS L_2_F, track_rp_104_ AS R_1_F, track_rp_120_ AS R_2_N, track_rp_124_ AS R_2_F "
    "FROM rp_events"
)

REQUIRE_ARM_HITS_SQL = """
SELECT * FROM (
  SELECT event_id, file_id,
    CAST(track_rp_5_.valid AS INTEGER) + CAST(track_rp_21_.valid AS INTEGER)
      + CAST(track_rp_25_.valid AS INTEGER) AS n_left,
    CAST(track_rp_104_.valid AS INTEGER) + CAST(track_rp_120_.valid AS INTEGER)
      + CAST(track_rp_124_.valid AS INTEGER) AS n_right
  FROM rp_events
) WHERE n_left >= 2 AND n_right >= 2"""

REQUIRE_COINCIDENCE_SQL = """
SELECT event_id, file_id, event_info_.run_no AS run_no FROM rp_events
WHERE coalesce(track_rp_21_.valid, false) AND coalesce(track_rp_25_.valid, false)
  AND coalesce(track_rp_120_.valid, false) AND coalesce(track_rp_124_.valid, false)"""

REBASE_TIME_SQL = """
SELECT event_id, file_id, event_info_."timestamp" AS raw_timestamp,
       event_info_."timestamp" - 1444860000 AS "timestamp"
FROM rp_events"""

DISTILL_EVENTS_SQL = (
    "WITH"
    + DISTILLED_CTE
    + f'\nSELECT event_id, file_id, run_no, event_no, raw_timestamp, "timestamp", {_ROLE_COLUMNS} FROM distilled'
)

RECONSTRUCT_KINEMATICS_SQL = (
    "WITH" + KINEMATICS_CTE + f'\nSELECT event_id, run_no, "timestamp", {_KINEMATICS} FROM kin'
)

FLAG_STANDARD_CUTS_SQL = (
    "WITH" + FLAGGED_CTE + '\nSELECT event_id, run_no, "timestamp", r1, r2, r7, cut1, cut2, cut7 FROM flagged'
)

SELECT_ELASTIC_EVENTS_SQL = (
    "WITH"
    + FLAGGED_CTE
    + '\nSELECT event_id, run_no, event_no, "timestamp", double_th_x, double_th_y, th, phi, t'
    + "\nFROM flagged WHERE cut1 AND cut2 AND cut7"
)

SINGLE_ARM_RECONSTRUCTION_SQL = (
    "WITH"
    + distilled_cte()
    + ","
    + kinematics_cte("distilled").replace(
        "CASE WHEN L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL "
        "AND R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL THEN",
        "CASE WHEN true THEN",
    )
    + """
SELECT event_id, 'L' AS arm,
  CASE WHEN L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL
       THEN left_th_x END AS th_x,
  CASE WHEN L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL
       THEN left_th_y END AS th_y,
  CASE WHEN L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL
       THEN left_vtx_x END AS vtx_x,
  CASE WHEN L_2_N.x IS NOT NULL AND L_2_N.y IS NOT NULL AND L_2_F.x IS NOT NULL AND L_2_F.y IS NOT NULL
       THEN left_vtx_y END AS vtx_y
FROM kin
UNION ALL
SELECT event_id, 'R' AS arm,
  CASE WHEN R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL
       THEN right_th_x END,
  CASE WHEN R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL
       THEN right_th_y END,
  CASE WHEN R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL
       THEN right_vtx_x END,
  CASE WHEN R_2_N.x IS NOT NULL AND R_2_N.y IS NOT NULL AND R_2_F.x IS NOT NULL AND R_2_F.y IS NOT NULL
       THEN right_vtx_y END
FROM kin"""
)

PREVIEW_DISTILLED_SQL = (
    "WITH"
    + DISTILLED_CTE
    + '\nSELECT event_id, file_id, run_no, "timestamp" FROM distilled'
    + '\nORDER BY event_id, file_id, "timestamp" NULLS FIRST LIMIT 10'
)

COUNT_EVENTS_SQL = (
    "WITH"
    + STAGED_FLAGGED_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
  CAST(count(*) FILTER (WHERE left_ok AND right_ok AND coincident) AS BIGINT) AS distilled_rows,
  CAST(count(*) FILTER (WHERE left_ok AND right_ok AND coincident AND t IS NOT NULL) AS BIGINT)
    AS reconstructed_rows,
  CAST(count(*) FILTER (WHERE left_ok AND right_ok AND coincident AND cut1) AS BIGINT) AS cut1_rows
FROM sflag"""
)

VALIDITY_PATTERN_COUNTS_SQL = """
WITH p AS (
  SELECT concat(
    CASE WHEN track_rp_5_.valid IS NULL THEN 'n' WHEN track_rp_5_.valid THEN '1' ELSE '0' END,
    CASE WHEN track_rp_21_.valid IS NULL THEN 'n' WHEN track_rp_21_.valid THEN '1' ELSE '0' END,
    CASE WHEN track_rp_25_.valid IS NULL THEN 'n' WHEN track_rp_25_.valid THEN '1' ELSE '0' END,
    CASE WHEN track_rp_104_.valid IS NULL THEN 'n' WHEN track_rp_104_.valid THEN '1' ELSE '0' END,
    CASE WHEN track_rp_120_.valid IS NULL THEN 'n' WHEN track_rp_120_.valid THEN '1' ELSE '0' END,
    CASE WHEN track_rp_124_.valid IS NULL THEN 'n' WHEN track_rp_124_.valid THEN '1' ELSE '0' END
  ) AS pattern FROM rp_events
)
SELECT pattern, CAST(count(*) AS BIGINT) AS rows,
  substr(pattern, 2, 1) = '1' AND substr(pattern, 3, 1) = '1' AND substr(pattern, 5, 1) = '1'
  AND substr(pattern, 6, 1) = '1' AND substr(pattern, 1, 1) <> 'n' AND substr(pattern, 4, 1) <> 'n' AS kept
FROM p GROUP BY pattern"""
