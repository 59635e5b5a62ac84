"""Structured Streaming versions of the rate, detector-health and cut-flow jobs.

Event files are read as a file stream with the declared event schema.  Each
job is a streaming aggregation in update mode: Spark keeps running counts per
key in its checkpointed state store, so a restarted query resumes from the
last committed micro-batch without losing or double counting a file, and no
row is ever dropped for arriving late (there is no watermark; the state is
bounded by the number of keys -- slots, runs, pots, minutes -- not by the
number of events).  Every micro-batch appends the new counts of the keys that
it changed, so its cost follows the new files and readers always find the
table.  Running counts never fall: the current count of a key is its largest,
also if a batch is written again after a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from diffract.functions.binning import Axis
from diffract.operators.cuts import standard_cuts
from diffract.operators.histograms import dense_counts
from diffract.operators.kinematics import reconstruct
from diffract.operators.selection import distill, distilled_condition, select_diagonal
from diffract.plans.common import RATE_AXIS, cut1_flag
from diffract.plans.cut_studies import CUT_FLOW_PER_RUN_SQL, cut_flow_aggregates
from diffract.plans.monitoring import POT_VALIDITY_RATES_SQL, pot_rows
from diffract.plans.rates import RATE_COMPARISON_SQL
from diffract.plans.sql_statements import FLAGGED_CTE
from diffract.sources.events import EVENT_SCHEMA, require_columns, table_path
from diffract.sources.sinks import fresh_folder, is_committed, is_folder


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    if is_folder(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Event files under ``source`` (a folder, glob or single file) as a stream, oldest first.

    Files that are there at the start must have all declared columns.
    """
    source = stream_source(spark, source)
    require_columns(spark, source, "parquet", EVENT_SCHEMA)
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def rate_counts(events: DataFrame, axis: Axis = RATE_AXIS) -> DataFrame:
    """Running per-slot counts of distilled events, all and passing cut 1."""
    kin = reconstruct(distill(events))
    return kin.groupBy(F.expr(axis.bin_sql("timestamp")).alias("bin")).agg(
        F.count(F.lit(1)).alias("all_events"), F.count_if(cut1_flag()).alias("cut1_events")
    )


def dense_rate_table(counts: DataFrame, axis: Axis = RATE_AXIS) -> DataFrame:
    """Sparse per-slot counts completed to every slot of the axis, with edges."""
    return dense_counts(counts, axis, ("all_events", "cut1_events"))


def pot_validity_counts(events: DataFrame) -> DataFrame:
    """Running per-run, per-pot valid-track counts."""
    v = F.col("valid")
    return pot_rows(events).groupBy("run_no", "pot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v).alias("valid_true"),
        F.count_if(~v).alias("valid_false"),
        F.count_if(v.isNull()).alias("valid_null"),
    )


def cut_flow_counts(events: DataFrame) -> DataFrame:
    """Running per-run cut flow."""
    staged = standard_cuts(reconstruct(select_diagonal(events)))
    kept = F.coalesce(distilled_condition(), F.lit(False))
    return staged.groupBy(F.col("event_info_.run_no").alias("run_no")).agg(*cut_flow_aggregates(kept))


def minute_rate_counts(events: DataFrame) -> DataFrame:
    """Running per-run counts of distilled events in one-minute event-time windows."""
    kin = reconstruct(distill(events)).where(F.col("raw_timestamp").isNotNull())
    start = F.timestamp_seconds(F.floor(F.col("raw_timestamp") / F.lit(60)) * F.lit(60))
    return kin.groupBy("run_no", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(cut1_flag()).alias("cut1_events")
    )


def start_aggregation(
    counts: DataFrame, checkpoint: str, output: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run a streaming count, appending changed counts to ``output``; read it with ``current_counts``.

    ``available_now`` processes what is there and stops; otherwise the query
    keeps running and picks up new files.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.hint("rebalance").write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The latest counts of every key that a streaming count has written to ``output``."""
    written = spark.read.parquet(output)
    return written.groupBy(*keys).agg(*(F.max(c).alias(c) for c in written.columns if c not in keys))


def run_to_end(
    spark: SparkSession,
    source: str,
    build: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    restarts: int = 1,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every file under ``source``, stopping and restarting ``restarts`` times.

    Each start reads the same checkpoint, so later starts find no new files
    and the totals stay exact.  Returns the final counts.
    """
    checkpoint, output = f"{folder}/checkpoint", f"{folder}/output"
    for _ in range(restarts + 1):
        query = start_aggregation(build(event_stream(spark, source, files_per_batch)), checkpoint, output)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    if not is_committed(spark, output):
        # No micro-batch ever ran: the source held no files.
        return build(spark.createDataFrame([], EVENT_SCHEMA))
    return current_counts(spark, output, keys)


def rate_comparison_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rate comparison of a table folder's event files, run to the end."""
    counts = run_to_end(spark, table_path(tables_dir, "rp_events"), rate_counts, ["bin"], fresh_folder(spark, "rate_stream"))
    return dense_rate_table(counts).select("slot", "bin", "low", "high", "all_events", "cut1_events")


def pot_validity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-run, per-pot valid-track counts, run to the end."""
    out = run_to_end(
        spark,
        table_path(tables_dir, "rp_events"),
        pot_validity_counts,
        ["run_no", "pot_id"],
        fresh_folder(spark, "pot_validity_stream"),
    )
    return out.withColumn("valid_fraction", F.col("valid_true") / F.col("rows"))


def cut_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-run cut flow, run to the end."""
    return run_to_end(
        spark, table_path(tables_dir, "rp_events"), cut_flow_counts, ["run_no"], fresh_folder(spark, "cut_flow_stream")
    )


def windowed_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-run event rate in one-minute windows, run to the end."""
    return run_to_end(
        spark,
        table_path(tables_dir, "rp_events"),
        minute_rate_counts,
        ["run_no", "window_start"],
        fresh_folder(spark, "windowed_rate_stream"),
    )


# ------------------------------------------------------------------ the same results in plain SQL
# Once every file is processed, the streams equal their batch counterparts.

RATE_COMPARISON_STREAM_SQL = RATE_COMPARISON_SQL
POT_VALIDITY_STREAM_SQL = POT_VALIDITY_RATES_SQL
CUT_FLOW_STREAM_SQL = CUT_FLOW_PER_RUN_SQL

WINDOWED_RATE_STREAM_SQL = (
    "WITH"
    + FLAGGED_CTE
    + """
SELECT run_no, make_timestamp(CAST(floor(raw_timestamp / 60) * 60 AS BIGINT) * 1000000) AS window_start,
  CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE cut1) AS BIGINT) AS cut1_events
FROM flagged WHERE raw_timestamp IS NOT NULL
GROUP BY run_no, floor(raw_timestamp / 60)"""
)
