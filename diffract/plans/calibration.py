"""Per-dataset calibration: dataset optics, dataset cuts, time drift and run rates.

Dataset parameters (time origin, beam momentum, optics of the four
reconstruction pots, cut 1) are turned into one row per run by joining the
small runs, datasets, optics and cut tables.  That table grows with the run
count only; it is broadcast after a size check and joined to the events on
``run_no``, so every event is reconstructed with its own dataset's values
inside one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.config import DEFAULT_ENVIRONMENT, DEFAULT_OPTICS, N_SIGMA, Environment
from diffract.functions.binning import slot_name
from diffract.operators.histograms import dense_groups, fill_by
from diffract.operators.cuts import named_quantity, named_quantity_sql, passes
from diffract.operators.kinematics import reconstruct
from diffract.operators.lookup import bounded_broadcast
from diffract.operators.selection import distill
from diffract.functions.binning import Axis
from diffract.plans.analysis import elastic_events
from diffract.plans.common import flagged, kinematics
from diffract.plans.sql_statements import DISTILLED_CTE, FLAGGED_CTE, KINEMATICS_CTE, keyed_histogram_sql, sql_double
from diffract.sources.events import events_in, table_in

T_AXIS = Axis(200, 0.0, 1.0)
"""|t| in GeV^2: 200 bins over [0, 1)."""

# Pot ids of the reconstruction roles of diagonal 45b_56t.
RECONSTRUCTION_POTS = {"L_2_N": 21, "L_2_F": 25, "R_2_N": 120, "R_2_F": 124}

# Near/far pot pairs checked for usable optics, with their arm.
OPTICS_PAIRS = ((20, 24, "L"), (21, 25, "L"), (120, 124, "R"), (121, 125, "R"))


def dataset_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset: time origin, window, momentum and reconstruction optics.

    Optics rows are spread into ``<role>_v_x`` ... columns by a grouped
    conditional aggregate (one row per dataset).
    """
    datasets = table_in(spark, tables_dir, "datasets")
    optics = table_in(spark, tables_dir, "optics")
    spread = []
    for role, pot in RECONSTRUCTION_POTS.items():
        for f in ("v_x", "L_x", "v_y", "L_y"):
            spread.append(F.max(F.when(F.col("pot_id") == pot, F.col(f))).alias(f"{role}_{f}"))
    wide = optics.groupBy("dataset").agg(*spread)
    return datasets.join(wide, "dataset", "left")


def run_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset parameters per run (runs joined with :func:`dataset_parameters`)."""
    runs = table_in(spark, tables_dir, "runs").select("run_no", "dataset")
    return runs.join(dataset_parameters(spark, tables_dir), "dataset", "left")


def kinematics_with_dataset_optics(spark: SparkSession, tables_dir: str, events: DataFrame | None = None) -> DataFrame:
    """Distilled rows of known runs, reconstructed with their dataset's optics and momentum.

    ``events`` replaces the stored event rows, e.g. by one row per event.
    """
    d = distill(events_in(spark, tables_dir) if events is None else events)
    params = bounded_broadcast(run_parameters(spark, tables_dir))
    joined = d.join(params, "run_no")
    prefixes = {role: f"{role}_" for role in RECONSTRUCTION_POTS}
    kin = reconstruct(joined, optics_prefixes=prefixes, momentum=F.col("beam_momentum"))
    return kin.withColumn("timestamp", F.col("raw_timestamp") - F.col("time_origin"))


def reconstruct_with_dataset_optics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinematics of each run with its own dataset's optics, momentum and time origin."""
    return kinematics_with_dataset_optics(spark, tables_dir).select(
        "event_id",
        "run_no",
        "dataset",
        "timestamp",
        "double_th_x",
        "double_th_y",
        "double_vtx_x",
        "double_vtx_y",
        "th",
        "phi",
        "t",
    )


def _column_bin(v: Column, bins: Column, low: Column, high: Column) -> Column:
    """Slot number with per-row axis parameters (same rules as a fixed axis)."""
    v = v.cast("double")
    inside = F.least(F.floor(bins * (v - low) / (high - low)), (bins - 1).cast("long"))
    return (
        F.when(v.isNull() | F.isnan(v), (bins + 1).cast("long"))
        .when(v < low, F.lit(-1).cast("long"))
        .when(v >= high, bins.cast("long"))
        .otherwise(inside)
    )


def rate_comparison_per_dataset(spark: SparkSession, tables_dir: str, n_sigma: float = N_SIGMA) -> DataFrame:
    """Rate comparison for every dataset with its own origin, window, optics, momentum and cut 1.

    The per-dataset axis is carried as columns, so all datasets are binned in
    one pass and one aggregation keyed by (dataset, slot).
    """
    kin = kinematics_with_dataset_optics(spark, tables_dir)
    cut1 = table_in(spark, tables_dir, "cut_params").where(F.col("cut_id") == 1).select(
        "dataset",
        F.col("qa").alias("cut_qa"),
        F.col("qb").alias("cut_qb"),
        F.col("a").alias("cut_a"),
        F.col("b").alias("cut_b"),
        F.col("c").alias("cut_c"),
        F.col("si").alias("cut_si"),
    )
    rows = kin.join(bounded_broadcast(cut1), "dataset", "left")
    r = F.expr(f"cut_a * {named_quantity_sql('cut_qa')} + cut_b * {named_quantity_sql('cut_qb')} + cut_c")
    axis_bins = (F.col("timestamp_max") - F.col("timestamp_min") + 1).cast("long")
    axis_low = F.col("timestamp_min").cast("double") - F.lit(0.5)
    axis_high = F.col("timestamp_max").cast("double") + F.lit(0.5)
    binned = rows.select(
        "dataset",
        _column_bin(F.col("timestamp"), axis_bins, axis_low, axis_high).alias("bin"),
        F.lit(1).cast("long").alias("all_events"),
        F.when(passes(r, F.col("cut_si"), n_sigma), 1).otherwise(0).cast("long").alias("cut1_events"),
    )
    counted = binned.groupBy("dataset", "bin").agg(
        F.sum("all_events").alias("all_events"), F.sum("cut1_events").alias("cut1_events")
    )
    axes = table_in(spark, tables_dir, "datasets").select(
        "dataset", axis_bins.alias("bins"), axis_low.alias("a_low"), axis_high.alias("a_high")
    )
    # Each dataset's axis (a few rows per dataset) travels with its counts.
    counted = counted.join(bounded_broadcast(axes), "dataset")
    dense = dense_groups(
        counted, ["dataset", "bins", "a_low", "a_high"], ["all_events", "cut1_events"],
        F.lit(-1).cast("long"), F.col("bins") + 1,
    )
    b = F.col("bin")
    width = (F.col("a_high") - F.col("a_low")) / F.col("bins")
    in_range = (b >= 0) & (b < F.col("bins"))
    return dense.select(
        "dataset",
        slot_name(b, F.col("bins")).alias("slot"),
        b.alias("bin"),
        F.when(in_range, F.col("a_low") + b * width).alias("low"),
        F.when(in_range, F.col("a_low") + (b + 1) * width).alias("high"),
        "all_events",
        "cut1_events",
    )


def dataset_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset with all cuts that the cut table defines for it, as the array ``cuts``."""
    cut = F.struct("qa", "qb", "a", "b", "c", "si")
    return table_in(spark, tables_dir, "cut_params").groupBy("dataset").agg(F.collect_list(cut).alias("cuts"))


def passes_all(cuts: Column, n_sigma: float = N_SIGMA) -> Column:
    """Whether an event passes every cut of an array made by :func:`dataset_cuts`."""
    def one(cut: Column) -> Column:
        residual = cut["a"] * named_quantity(cut["qa"]) + cut["b"] * named_quantity(cut["qb"]) + cut["c"]
        return passes(residual, cut["si"], n_sigma)

    return F.forall(cuts, one)


def t_distribution_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|t| histogram of each dataset's elastic candidates, with its own optics, momentum and cuts.

    Candidates pass every cut the cut table defines for their dataset,
    whatever its number.  A dataset without cuts has no elastic selection and
    is left out.
    """
    kin = kinematics_with_dataset_optics(spark, tables_dir)
    rows = kin.join(bounded_broadcast(dataset_cuts(spark, tables_dir)), "dataset")
    return fill_by(rows.where(passes_all(F.col("cuts"))), ["dataset"], F.col("t"), T_AXIS)


def far_pot_residuals(spark: SparkSession, tables_dir: str, environment: Environment = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Measured minus predicted hit in each arm's 1_F pot, per run and arm.

    The angles and vertices reconstructed from the 2_N and 2_F pots predict
    the 1_F hit through the 1_F optics (x = v_x*vtx_x + s*L_x*th_x, likewise
    y); with correct optics and alignment the residuals centre on zero.  Rows
    count when the 1_F pot has a valid track; NULL or NaN residuals are left
    out of the statistics.  One pass, one keyed aggregate.
    """
    kin = kinematics(spark, tables_dir)
    o = environment.optics
    arms = []
    for arm, prefix, role, sign in (("L", "left", "L_1_F", -1), ("R", "right", "R_1_F", 1)):
        unit = o.role(role)
        pred_x = F.lit(unit.v_x) * F.col(f"{prefix}_vtx_x") + F.lit(sign * unit.L_x) * F.col(f"{prefix}_th_x")
        pred_y = F.lit(unit.v_y) * F.col(f"{prefix}_vtx_y") + F.lit(sign * unit.L_y) * F.col(f"{prefix}_th_y")
        arms.append(
            F.struct(
                F.lit(arm).alias("arm"),
                F.coalesce(F.col(f"{role}.valid"), F.lit(False)).alias("valid"),
                (F.col(f"{role}.x") - pred_x).alias("dx"),
                (F.col(f"{role}.y") - pred_y).alias("dy"),
            )
        )
    rows = kin.select("run_no", F.inline(F.array(*arms))).where(F.col("valid"))
    dx = F.when(~F.isnan("dx"), F.col("dx"))
    dy = F.when(~F.isnan("dy"), F.col("dy"))
    return rows.groupBy("run_no", "arm").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(dx).alias("n"),
        F.avg(dx).alias("mean_dx"),
        F.stddev_samp(dx).alias("std_dx"),
        F.avg(dy).alias("mean_dy"),
        F.stddev_samp(dy).alias("std_dy"),
    )


def optics_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruction determinants of each dataset's near/far pot pairs, and usability."""
    optics = table_in(spark, tables_dir, "optics")
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias("near_pot"), F.lit(f).alias("far_pot"), F.lit(arm).alias("arm"))
            for n, f, arm in OPTICS_PAIRS
        ]
    )
    wanted = optics.select("dataset").distinct().select("dataset", F.inline(pairs))
    near = optics.select(
        "dataset",
        F.col("pot_id").alias("near_pot"),
        *[F.col(c).alias(f"n_{c}") for c in ("v_x", "L_x", "v_y", "L_y")],
    )
    far = optics.select(
        "dataset",
        F.col("pot_id").alias("far_pot"),
        *[F.col(c).alias(f"f_{c}") for c in ("v_x", "L_x", "v_y", "L_y")],
    )
    j = wanted.join(near, ["dataset", "near_pot"], "left").join(far, ["dataset", "far_pot"], "left")
    d_x = F.col("n_v_x") * F.col("f_L_x") - F.col("f_v_x") * F.col("n_L_x")
    d_y = F.col("n_v_y") * F.col("f_L_y") - F.col("f_v_y") * F.col("n_L_y")
    usable = (
        d_x.isNotNull()
        & d_y.isNotNull()
        & (F.abs(d_x) > 0)
        & (F.abs(d_y) > 0)
        & (F.col("n_L_y") != 0)
        & (F.col("f_L_y") != 0)
    )
    return j.select(
        "dataset",
        F.col("near_pot").cast("int").alias("near_pot"),
        F.col("far_pot").cast("int").alias("far_pot"),
        "arm",
        d_x.alias("d_x"),
        d_y.alias("d_y"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )


def vertex_drift(spark: SparkSession, tables_dir: str, block_seconds: int = 600) -> DataFrame:
    """Mean double-arm vertex of elastic candidates in blocks of ten minutes, per run."""
    el = elastic_events(spark, tables_dir).where(F.col("raw_timestamp").isNotNull())
    block = (F.floor(F.col("raw_timestamp") / F.lit(block_seconds)) * F.lit(block_seconds)).cast("long")
    vx = F.when(~F.isnan("double_vtx_x"), F.col("double_vtx_x"))
    vy = F.when(~F.isnan("double_vtx_y"), F.col("double_vtx_y"))
    return el.groupBy("run_no", block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(vx).alias("mean_vtx_x"), F.avg(vy).alias("mean_vtx_y")
    )


def event_rate_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per second over each run's own span of distilled times, empty seconds included.

    Each second that has events also yields the empty ones up to the next such
    second, first by the hour and then by the second, so that a gap of any
    length never becomes one long array.
    """
    d = distill(events_in(spark, tables_dir)).where(F.col("timestamp").isNotNull())
    counted = d.groupBy("run_no", F.col("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("at").over(Window.partitionBy("run_no").orderBy("at"))
    counted = counted.withColumn("last", F.coalesce(following - 1, F.col("at")))
    hours = counted.select("*", F.explode(F.expr("sequence(0L, (last - at) div 3600)")).alias("hour"))
    seconds = hours.select(
        "run_no", "at", "n",
        F.explode(F.expr("sequence(at + hour * 3600, least(last, at + hour * 3600 + 3599))")).alias("second"),
    )
    return seconds.select("run_no", "second", F.when(F.col("second") == F.col("at"), F.col("n")).otherwise(0).alias("events"))


def luminosity_normalised_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distilled events of every second, all and those passing cut 1, per unit of luminosity.

    A row for each run and second with an event or a luminosity reading.
    Rates are NULL where the luminosity is not above 0.  Events meet the
    readings as counts per second, never one by one.
    """
    events = flagged(spark, tables_dir).where("run_no is not null and raw_timestamp is not null")
    counts = events.groupBy("run_no", F.col("raw_timestamp").alias("second")).agg(
        F.count(F.lit(1)).alias("all_events"), F.count_if("cut1").alias("cut1_events")
    )
    readings = spark.read.parquet(f"{tables_dir}/luminosity.parquet").select("run_no", "second", "luminosity")
    fills = table_in(spark, tables_dir, "runs").select("run_no", "fill_no")
    rates = readings.join(counts, ["run_no", "second"], "full").join(bounded_broadcast(fills), "run_no", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("all_events", "cut1_events")}
    usable = F.when((F.col("luminosity") > 0) & ~F.isnan("luminosity"), F.col("luminosity"))
    return rates.select(
        "run_no", F.col("second").cast("long").alias("second"), "fill_no", "luminosity",
        *(n.alias(c) for c, n in counts.items()),
        (counts["all_events"] / usable).alias("all_per_luminosity"), (counts["cut1_events"] / usable).alias("cut1_per_luminosity"),
    )


# ------------------------------------------------------------------ the same results in plain SQL


def _per_row_arm(near: str, far: str, pn: str, pf: str, sign: str) -> dict[str, str]:
    dx = f"({pn}_v_x * {pf}_L_x - {pf}_v_x * {pn}_L_x)"
    dy = f"({pn}_v_y * {pf}_L_y - {pf}_v_y * {pn}_L_y)"
    th_x = f"({pn}_v_x * {far}.x - {pf}_v_x * {near}.x) / {dx}"
    vtx_x = f"({near}.x * {pf}_L_x - {far}.x * {pn}_L_x) / {dx}"
    th_y = f"({near}.y / {pn}_L_y + {far}.y / {pf}_L_y) / 2e0"
    vtx_y = f"({near}.y * {pf}_L_y - {far}.y * {pn}_L_y) / {dy}"
    if sign == "-":
        th_x, th_y = f"-({th_x})", f"-({th_y})"
    return {"th_x": th_x, "th_y": th_y, "vtx_x": vtx_x, "vtx_y": vtx_y}


_ALL8 = " AND ".join(f"{r}.{a} IS NOT NULL" for r in ("L_2_N", "L_2_F", "R_2_N", "R_2_F") for a in ("x", "y"))
_SPREAD = ", ".join(
    f"max(CASE WHEN pot_id = {pot} THEN {f} END) AS {role}_{f}"
    for role, pot in RECONSTRUCTION_POTS.items()
    for f in ("v_x", "L_x", "v_y", "L_y")
)
_L = _per_row_arm("L_2_N", "L_2_F", "L_2_N", "L_2_F", "-")
_R = _per_row_arm("R_2_N", "R_2_F", "R_2_N", "R_2_F", "+")

DATASET_KINEMATICS_CTE = (
    DISTILLED_CTE
    + f""",
opt AS (SELECT dataset, {_SPREAD} FROM optics GROUP BY dataset),
params AS (
  SELECT r.run_no, r.dataset, d.* EXCLUDE (dataset), o.* EXCLUDE (dataset)
  FROM runs r LEFT JOIN datasets d ON r.dataset = d.dataset LEFT JOIN opt o ON r.dataset = o.dataset
),
dj AS (SELECT e.*, p.* EXCLUDE (run_no) FROM distilled e JOIN params p ON e.run_no = p.run_no),
darms AS (
  SELECT *,
"""
    + ",\n".join(
        [f"    CASE WHEN {_ALL8} THEN {e} END AS left_{k}" for k, e in _L.items()]
        + [f"    CASE WHEN {_ALL8} THEN {e} END AS right_{k}" for k, e in _R.items()]
    )
    + """
  FROM dj
),
dkin AS (
  SELECT *,
    (left_th_x + right_th_x) / 2e0 AS double_th_x,
    (left_th_y + right_th_y) / 2e0 AS double_th_y,
    (left_vtx_x + right_vtx_x) / 2e0 AS double_vtx_x,
    (left_vtx_y + right_vtx_y) / 2e0 AS double_vtx_y,
    raw_timestamp - time_origin AS ds_timestamp
  FROM darms
),
dfull AS (
  SELECT *,
    sqrt(double_th_x * double_th_x + double_th_y * double_th_y) AS th,
    atan2(double_th_y, double_th_x) AS phi,
    beam_momentum * beam_momentum * double_th_x * double_th_x
      + beam_momentum * beam_momentum * double_th_y * double_th_y AS t
  FROM dkin
)"""
)

RECONSTRUCT_WITH_DATASET_OPTICS_SQL = (
    "WITH"
    + DATASET_KINEMATICS_CTE
    + """
SELECT event_id, run_no, dataset, ds_timestamp AS "timestamp", double_th_x, double_th_y, double_vtx_x,
  double_vtx_y, th, phi, t
FROM dfull"""
)

_QUANTITY_CASES = {
    "right.th_x": "right_th_x",
    "left.th_x": "left_th_x",
    "right.th_y": "right_th_y",
    "left.th_y": "left_th_y",
    "double.th_x": "double_th_x",
    "right.vtx_x - left.vtx_x": "(right_vtx_x - left_vtx_x)",
}


def _case(name: str) -> str:
    return "CASE " + " ".join(f"WHEN {name} = '{k}' THEN {v}" for k, v in _QUANTITY_CASES.items()) + " END"


RATE_COMPARISON_PER_DATASET_SQL = (
    "WITH"
    + DATASET_KINEMATICS_CTE
    + f""",
c1 AS (SELECT * FROM cut_params WHERE cut_id = 1),
flagged AS (
  SELECT f.dataset, f.ds_timestamp AS v,
    f.timestamp_max - f.timestamp_min + 1 AS bins,
    CAST(f.timestamp_min AS DOUBLE) - 5e-1 AS lo, CAST(f.timestamp_max AS DOUBLE) + 5e-1 AS hi,
    coalesce(NOT isnan(c.a * {_case("c.qa")} + c.b * {_case("c.qb")} + c.c)
      AND abs(c.a * {_case("c.qa")} + c.b * {_case("c.qb")} + c.c) <= 4e0 * c.si, false) AS pass1
  FROM dfull f LEFT JOIN c1 c ON f.dataset = c.dataset
),
binned AS (
  SELECT dataset, CASE WHEN v IS NULL OR isnan(CAST(v AS DOUBLE)) THEN bins + 1
    WHEN CAST(v AS DOUBLE) < lo THEN -1 WHEN CAST(v AS DOUBLE) >= hi THEN bins
    ELSE least(CAST(floor(bins * (CAST(v AS DOUBLE) - lo) / (hi - lo)) AS BIGINT), bins - 1) END AS bin, pass1
  FROM flagged
),
counted AS (
  SELECT dataset, bin, CAST(count(*) AS BIGINT) AS all_events,
    CAST(count(*) FILTER (WHERE pass1) AS BIGINT) AS cut1_events
  FROM binned GROUP BY dataset, bin
),
axes AS (
  SELECT dataset, timestamp_max - timestamp_min + 1 AS bins,
    CAST(timestamp_min AS DOUBLE) - 5e-1 AS lo, CAST(timestamp_max AS DOUBLE) + 5e-1 AS hi
  FROM datasets WHERE dataset IN (SELECT dataset FROM counted)
),
slots AS (SELECT *, CAST(unnest(range(-1, bins + 2)) AS BIGINT) AS bin FROM axes)
SELECT s.dataset,
  CASE WHEN s.bin = -1 THEN 'underflow' WHEN s.bin = s.bins THEN 'overflow'
       WHEN s.bin = s.bins + 1 THEN 'missing' ELSE 'bin' END AS slot,
  s.bin,
  CASE WHEN s.bin >= 0 AND s.bin < s.bins THEN s.lo + s.bin * ((s.hi - s.lo) / s.bins) END AS low,
  CASE WHEN s.bin >= 0 AND s.bin < s.bins THEN s.lo + (s.bin + 1) * ((s.hi - s.lo) / s.bins) END AS high,
  coalesce(c.all_events, 0) AS all_events, coalesce(c.cut1_events, 0) AS cut1_events
FROM slots s LEFT JOIN counted c ON s.dataset = c.dataset AND s.bin = c.bin"""
)

OPTICS_CHECK_SQL = """
WITH ds AS (
  SELECT dataset, unnest([{'near_pot': 20, 'far_pot': 24, 'arm': 'L'}, {'near_pot': 21, 'far_pot': 25, 'arm': 'L'},
                          {'near_pot': 120, 'far_pot': 124, 'arm': 'R'}, {'near_pot': 121, 'far_pot': 125, 'arm': 'R'}],
                recursive := true)
  FROM (SELECT DISTINCT dataset FROM optics)
),
w AS (
  SELECT ds.dataset, ds.near_pot, ds.far_pot, ds.arm,
    n.v_x AS nvx, n.L_x AS nlx, n.v_y AS nvy, n.L_y AS nly, f.v_x AS fvx, f.L_x AS flx, f.v_y AS fvy, f.L_y AS fly
  FROM ds
  LEFT JOIN optics n ON n.dataset = ds.dataset AND n.pot_id = ds.near_pot
  LEFT JOIN optics f ON f.dataset = ds.dataset AND f.pot_id = ds.far_pot
)
SELECT dataset, CAST(near_pot AS INTEGER) AS near_pot, CAST(far_pot AS INTEGER) AS far_pot, arm,
  nvx * flx - fvx * nlx AS d_x, nvy * fly - fvy * nly AS d_y,
  coalesce(nvx * flx - fvx * nlx IS NOT NULL AND nvy * fly - fvy * nly IS NOT NULL
    AND abs(nvx * flx - fvx * nlx) > 0 AND abs(nvy * fly - fvy * nly) > 0 AND nly <> 0 AND fly <> 0, false) AS usable
FROM w"""

VERTEX_DRIFT_SQL = (
    "WITH"
    + FLAGGED_CTE
    + """
SELECT run_no, CAST(floor(raw_timestamp / 600) * 600 AS BIGINT) AS block, CAST(count(*) AS BIGINT) AS n,
  avg(CASE WHEN NOT isnan(double_vtx_x) THEN double_vtx_x END) AS mean_vtx_x,
  avg(CASE WHEN NOT isnan(double_vtx_y) THEN double_vtx_y END) AS mean_vtx_y
FROM flagged WHERE cut1 AND cut2 AND cut7 AND raw_timestamp IS NOT NULL
GROUP BY run_no, floor(raw_timestamp / 600)"""
)

EVENT_RATE_PER_RUN_SQL = (
    "WITH"
    + DISTILLED_CTE
    + """,
c AS (SELECT run_no, "timestamp" AS second, count(*) AS n FROM distilled WHERE "timestamp" IS NOT NULL
      GROUP BY run_no, "timestamp"),
spans AS (SELECT run_no, min(second) AS first, max(second) AS last FROM c GROUP BY run_no),
seconds AS (SELECT run_no, CAST(unnest(range(first, last + 1)) AS BIGINT) AS second FROM spans)
SELECT s.run_no, s.second, CAST(coalesce(c.n, 0) AS BIGINT) AS events
FROM seconds s LEFT JOIN c ON s.run_no IS NOT DISTINCT FROM c.run_no AND s.second = c.second"""
)


_CUT_RESIDUAL_SQL = f"(c.a * {_case('c.qa')} + c.b * {_case('c.qb')} + c.c)"

T_DISTRIBUTION_PER_DATASET_SQL = (
    "WITH"
    + DATASET_KINEMATICS_CTE
    + f""",
numbered AS (SELECT row_number() OVER () AS nth, * FROM dfull),
passing AS (SELECT nth FROM numbered f JOIN cut_params c ON f.dataset = c.dataset GROUP BY nth
            HAVING bool_and(coalesce(NOT isnan({_CUT_RESIDUAL_SQL}) AND abs({_CUT_RESIDUAL_SQL}) <= 4e0 * c.si, false))),
ds_elastic AS (SELECT * FROM numbered WHERE nth IN (SELECT nth FROM passing)),"""
    + keyed_histogram_sql("ds_elastic", ["dataset"], "t", 200, 0.0, 1.0, {"entries": "true"})
    + "\nSELECT * FROM h"
)


def _far_pot_sql(arm: str, prefix: str, role: str, sign: int) -> str:
    u = DEFAULT_OPTICS.role(role)
    pred_x = f"{sql_double(u.v_x)} * {prefix}_vtx_x + {sql_double(sign * u.L_x)} * {prefix}_th_x"
    pred_y = f"{sql_double(u.v_y)} * {prefix}_vtx_y + {sql_double(sign * u.L_y)} * {prefix}_th_y"
    return (
        f"SELECT run_no, '{arm}' AS arm, {role}.x - ({pred_x}) AS dx, {role}.y - ({pred_y}) AS dy "
        f"FROM kin WHERE coalesce({role}.valid, false)"
    )


FAR_POT_RESIDUALS_SQL = (
    "WITH"
    + KINEMATICS_CTE
    + ",\nres AS ("
    + _far_pot_sql("L", "left", "L_1_F", -1)
    + "\n  UNION ALL "
    + _far_pot_sql("R", "right", "R_1_F", 1)
    + """),
ok AS (SELECT run_no, arm, CASE WHEN NOT isnan(dx) THEN dx END AS dx, CASE WHEN NOT isnan(dy) THEN dy END AS dy FROM res)
SELECT run_no, arm, CAST(count(*) AS BIGINT) AS n_valid, CAST(count(dx) AS BIGINT) AS n, avg(dx) AS mean_dx,
  stddev_samp(dx) AS std_dx, avg(dy) AS mean_dy, stddev_samp(dy) AS std_dy
FROM ok GROUP BY run_no, arm"""
)
