"""Elastic physics from unique events: cross-section, slope, efficiency, accidental background, unfolding, optics.

All jobs here count each physical event once, reduced to few numbers before
anything else happens, so their results do not change when a file is read
twice.  Events are shuffled once, by event.  What follows works on counts per
run and bin, or on sums per dataset.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diffract.config import DEFAULT_DIAGONAL, DEFAULT_OPTICS, LEFT_POTS, N_SIGMA, diagonal_pots, standard_cut
from diffract.functions.literals import double_literal
from diffract.operators.acceptance import is_visible, visible_region, visible_share
from diffract.operators.histograms import fill
from diffract.operators.kinematics import ARM_FIELDS, COORDINATES, combine_arms, reconstruct
from diffract.operators.lookup import bounded_broadcast
from diffract.operators.selection import distill
from diffract.plans.analysis import elastic_events
from diffract.plans.bookkeeping import unique_events
from diffract.plans.common import distilled
from diffract.plans.calibration import RECONSTRUCTION_POTS, T_AXIS, dataset_cuts, kinematics_with_dataset_optics, passes_all
from diffract.sources.events import table_in
from diffract.sources.sinks import fresh_folder, write_and_read

DIAGONAL_POTS = diagonal_pots(DEFAULT_DIAGONAL)
#: Bins of |t| whose cross-section is fitted: 0.05 to 0.2 GeV^2.
FITTED_BINS = (10, 39)
FITTED_VALUES = ("slope", "dsigma_dt_0", "sigma_elastic")


def diagonal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event with the six pots of the default diagonal."""
    return unique_events(spark, tables_dir, DIAGONAL_POTS.values())


def elastic_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique events that pass every cut of their dataset, reconstructed with its optics; datasets without cuts have none."""
    events = kinematics_with_dataset_optics(spark, tables_dir, diagonal_events(spark, tables_dir))
    with_cuts = events.join(bounded_broadcast(dataset_cuts(spark, tables_dir)), "dataset")
    return with_cuts.where(passes_all(F.col("cuts"))).drop("cuts")


def t_acceptance_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|t| histogram of elastic candidates, each seen one weighted by how much of the azimuth is visible at its angle."""
    pots = [(pot, DEFAULT_OPTICS.role(role).L_x, DEFAULT_OPTICS.role(role).L_y) for role, pot in RECONSTRUCTION_POTS.items()]
    optics = spark.createDataFrame(pots, "pot_id int, L_x double, L_y double")
    region = visible_region(optics, table_in(spark, tables_dir, "pot_limits"), [])
    events = elastic_events(spark, tables_dir).select("t", "th", "phi", region.scalar().alias("region"))
    events = events.withColumn("share", visible_share())
    seen = is_visible() & (F.col("share") > 0)
    return fill(events, F.col("t"), T_AXIS, {"entries": None, "accepted": seen}, {"corrected": F.when(seen, 1 / F.col("share"))})


# ------------------------------------------------------------------ cross-section


def luminous_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the luminosity table above 0."""
    return table_in(spark, tables_dir, "luminosity").where("luminosity > 0 and not isnan(luminosity)")


def luminosity_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dataset, run_no, lumi``: integrated luminosity of the runs that have any."""
    runs = table_in(spark, tables_dir, "runs").select("run_no", "dataset")
    sums = luminous_seconds(spark, tables_dir).groupBy("run_no").agg(F.sum("luminosity").alias("lumi"))
    return sums.join(runs, "run_no").select("dataset", "run_no", "lumi")


def corrected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dataset, run_no, bin, events, w, ww``: seen elastic events per run and bin of |t|, and sums of their weights.

    The weight is the inverse of the visible share of the azimuth.  Only
    seconds with luminosity count.
    """
    optics = table_in(spark, tables_dir, "optics").where(F.col("pot_id").isin(*RECONSTRUCTION_POTS.values()))
    regions = visible_region(optics, table_in(spark, tables_dir, "pot_limits"), ["dataset"])
    seconds = luminous_seconds(spark, tables_dir).select("run_no", F.col("second").alias("raw_timestamp"))
    events = elastic_sample(spark, tables_dir).select("dataset", "run_no", "raw_timestamp", "t", "th", "phi")
    events = events.join(bounded_broadcast(seconds), ["run_no", "raw_timestamp"], "left_semi")
    events = events.join(bounded_broadcast(regions), "dataset").withColumn("share", visible_share())
    seen = events.where(is_visible() & (F.col("share") > 0) & (F.col("t") < 1)).withColumn("w", 1 / F.col("share"))
    return seen.groupBy("dataset", "run_no", F.floor(200 * F.col("t")).alias("bin")).agg(
        F.count("*").alias("events"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("w")).alias("ww")
    )


def _cross_section(w: str = "w", ww: str = "ww", lumi: str = "lumi") -> dict[str, Column]:
    """Cross-section per GeV^2 and its error from sums of weights in a bin of 0.005 GeV^2."""
    return {"dsigma_dt": F.expr(f"{w} / ({lumi} * 0.005e0)"), "error": F.expr(f"sqrt({ww}) / ({lumi} * 0.005e0)")}


def differential_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic cross-section per dataset and bin of |t|: corrected counts over the luminosity they were taken in."""
    counts = corrected_counts(spark, tables_dir).groupBy("dataset", "bin").agg(*(F.sum(c).alias(c) for c in ("events", "w", "ww")))
    measured = luminosity_per_run(spark, tables_dir).groupBy("dataset").agg(F.sum("lumi").alias("lumi"))
    measured = measured.join(dataset_cuts(spark, tables_dir), "dataset", "left_semi")
    measured = measured.join(table_in(spark, tables_dir, "datasets"), "dataset", "left_semi")
    bins = measured.select("dataset", "lumi", F.explode(F.expr("sequence(0L, 199L)")).alias("bin"))
    return bins.join(counts, ["dataset", "bin"], "left").fillna(0, ["events", "w", "ww"]).withColumns(_cross_section()).select(
        "dataset", "bin", (F.col("bin") / 200).alias("low"), ((F.col("bin") + 1) / 200).alias("high"), "events", "dsigma_dt", "error"
    )


def exponential_fit(points: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n_bins, slope, dsigma_dt_0, sigma_elastic`` of ``dsigma_dt = dsigma_dt_0 * exp(-slope * t)``.

    A weighted least-squares line through the logarithms of the bins that are
    fitted and have events.  Its sums are ordinary aggregates, with ``t``
    taken from the middle of the range to keep them exact.
    """
    middle = (FITTED_BINS[0] + FITTED_BINS[1] + 1) / 400
    used = F.col("bin").between(*FITTED_BINS) & (F.col("events") > 0)
    points = points.select(
        *keys, F.when(used, (F.col("bin") + 0.5) / 200 - middle).alias("x"), F.when(used, F.log("dsigma_dt")).alias("y"),
        F.when(used, F.pow(F.col("dsigma_dt") / F.when(used, F.col("error")), 2)).alias("v"),
    )
    sums = points.groupBy(*keys).agg(F.count("x").alias("n_bins"), *(
        F.expr(f"sum({e})").alias(name)
        for name, e in (("s", "v"), ("sx", "v * x"), ("sy", "v * y"), ("sxx", "v * x * x"), ("sxy", "v * x * y"))
    ))
    rise = F.expr("if(n_bins >= 2, try_divide(s * sxy - sx * sy, s * sxx - sx * sx), null)")
    fitted = sums.withColumn("slope", -rise).withColumn(
        "dsigma_dt_0", F.exp((F.col("sy") + F.col("slope") * F.col("sx")) / F.col("s") + F.col("slope") * middle)
    )
    total = F.when(F.col("slope") > 0, F.col("dsigma_dt_0") / F.col("slope"))
    return fitted.select(*keys, "n_bins", "slope", "dsigma_dt_0", total.alias("sigma_elastic"))


def elastic_slope_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of each dataset's elastic cross-section at low |t|, its value at 0 and the total elastic cross-section."""
    return exponential_fit(differential_cross_section(spark, tables_dir), ["dataset"])


def elastic_slope_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fit of :func:`elastic_slope_fit` with errors from leaving out one run at a time.

    Counts per run are stored once; a dataset without one of its runs is the
    dataset's sums less that run's.
    """
    folder = fresh_folder(spark, "slope_errors")
    counts = write_and_read(corrected_counts(spark, tables_dir), f"{folder}/counts")
    runs = luminosity_per_run(spark, tables_dir).join(dataset_cuts(spark, tables_dir), "dataset", "left_semi")
    runs = write_and_read(runs.join(table_in(spark, tables_dir, "datasets"), "dataset", "left_semi"), f"{folder}/runs")
    bins = F.explode(F.expr(f"sequence({FITTED_BINS[0]}L, {FITTED_BINS[1]}L)")).alias("bin")
    totals = runs.groupBy("dataset").agg(F.sum("lumi").alias("lumi"))
    # Run NULL stands for all runs together.
    left_out = totals.select("dataset", F.lit(None).cast("int").alias("run_no"), "lumi", F.lit(0.0).alias("less")).union(
        runs.join(totals.withColumnRenamed("lumi", "all"), "dataset").select("dataset", "run_no", "all", "lumi")
    ).select("dataset", "run_no", (F.col("lumi") - F.col("less")).alias("lumi"), bins)
    sums = counts.groupBy("dataset", "bin").agg(*(F.sum(c).alias(f"all_{c}") for c in ("events", "w", "ww")))
    points = left_out.join(sums, ["dataset", "bin"], "left").join(counts, ["dataset", "run_no", "bin"], "left")
    points = points.withColumns({c: F.expr(f"coalesce(all_{c}, 0) - coalesce({c}, 0)") for c in ("events", "w", "ww")})
    points = points.withColumns({c: F.when((F.col("events") > 0) & (F.col("lumi") > 0), e) for c, e in _cross_section().items()})
    fits = exponential_fit(points, ["dataset", "run_no"])
    replica = F.col("run_no").isNotNull()

    def error(value: str) -> Column:
        r = F.col("runs")
        whole = (r >= 2) & (F.col(f"n_{value}") == r)
        return F.when(whole, F.sqrt((r - 1) * F.col(f"var_{value}"))).alias(f"{value}_error")

    spread = fits.groupBy("dataset").agg(F.count_if(replica).alias("runs"), *(
        column for v in FITTED_VALUES for column in (
            F.max(F.when(~replica, F.col(v))).alias(v), F.count(F.when(replica, F.col(v))).alias(f"n_{v}"),
            F.var_pop(F.when(replica, F.col(v))).alias(f"var_{v}"),
        )
    ))
    return spread.select("dataset", "runs", *(column for v in FITTED_VALUES for column in (F.col(v), error(v))))


# ------------------------------------------------------------------ background and efficiency


def paired_with_next(events: DataFrame, key: str, order: str, columns: list[str], folder: str) -> DataFrame:
    """Add ``next_<column>`` from the next row of the same ``key`` in ``order``, the last row taking the key's first.

    The rows are cut into ordered blocks that share out even one key that has
    most of them.  A row at the end of a block takes its values from a table
    of the blocks' first rows.
    """
    blocks = events.repartitionByRange(key, order).withColumn("block", F.spark_partition_id())
    rows = write_and_read(blocks, f"{folder}/blocks")
    values = F.struct(*columns)
    firsts = rows.groupBy(key, "block").agg(F.min_by(values, order).alias("first"))
    in_key = Window.partitionBy(key).orderBy("block")
    following = F.coalesce(F.lead("first").over(in_key), F.first("first").over(in_key))
    firsts = firsts.select(key, "block", following.alias("following"))
    inside = F.lead(values).over(Window.partitionBy(key, "block").orderBy(order))
    paired = rows.withColumn("inside", inside).join(firsts, [key, "block"]).withColumn("next", F.coalesce("inside", "following"))
    return paired.select(*events.columns, *(F.col(f"next.{c}").alias(f"next_{c}") for c in columns))


def mixed_event_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidental events among each run's selected ones, from pairs of arms that belong to different events.

    Pairs pass the cuts only by accident.  Their number is scaled to the
    events that fail the cuts; it is NULL if all pairs pass.
    """
    finite = " and ".join(f"{c} is not null and not isnan({c})" for c in COORDINATES)
    arms = [f"{arm}_{f}" for arm in ("left", "right") for f in ARM_FIELDS]
    events = reconstruct(distill(diagonal_events(spark, tables_dir)).where(finite)).select("run_no", "event_id", *arms)
    right = [f"right_{f}" for f in ARM_FIELDS]
    pairs = paired_with_next(events, "run_no", "event_id", right, fresh_folder(spark, "mixed_events"))
    runs = table_in(spark, tables_dir, "runs").select("run_no", "dataset").join(dataset_cuts(spark, tables_dir), "dataset")
    pairs = combine_arms(pairs.join(bounded_broadcast(runs), "run_no")).withColumn("selected", passes_all(F.col("cuts")))
    mixed = combine_arms(pairs.withColumns({c: F.col(f"next_{c}") for c in right}))
    counts = mixed.withColumn("mixed", passes_all(F.col("cuts"))).groupBy("run_no").agg(
        F.count("*").alias("n_events"), F.count_if("selected").alias("selected"), F.count_if("mixed").alias("mixed_selected")
    )
    return counts.where("n_events >= 2").withColumn("background", F.expr(
        "try_divide(double(mixed_selected) * (n_events - selected), n_events - mixed_selected)"
    ))


def pot_efficiency_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each reconstruction pot has a track when the other three show an elastic event.

    They do if all are valid and the vertical angle from the pot's partner
    in its arm agrees with that of the opposite arm within four widths of cut 2.
    """
    pots = RECONSTRUCTION_POTS
    events = unique_events(spark, tables_dir, pots.values())

    def angle(role: str) -> str:
        return f"({'-' if role[0] == 'L' else ''}track_rp_{pots[role]}_.y / {double_literal(DEFAULT_OPTICS.role(role).L_y)})"

    probes = []
    for role, pot in pots.items():
        partner = next(r for r in pots if r[0] == role[0] and r != role)
        opposite = [r for r in pots if r[0] != role[0]]
        agree = f"abs({angle(partner)} - ({' + '.join(map(angle, opposite))}) / 2) <= {double_literal(N_SIGMA * standard_cut(2).si)}"
        tag = " and ".join([f"track_rp_{pots[r]}_.valid" for r in (partner, *opposite)] + [agree])
        probes.append(f"struct({pot} as pot_id, {tag} as tag, coalesce(track_rp_{pot}_.valid, false) as found)")
    tags = events.select("event_info_.run_no", F.expr(f"inline(array({', '.join(probes)}))")).where("tag")
    counts = tags.groupBy("run_no", "pot_id").agg(F.count("*").alias("tags"), F.count_if("found").alias("found"))
    return counts.withColumn("efficiency", F.col("found") / F.col("tags"))


# ------------------------------------------------------------------ resolution and optics


def unfold(measured: np.ndarray, response: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Iterative unfolding: ``response[i, k]`` is the probability that bin ``k`` is seen as bin ``i``.

    Each round shares out the measured entries of a bin over those that feed
    it, in proportion to what the present result would send there.
    """
    result = measured.astype(float)
    for _ in range(rounds):
        expected = response @ result
        ratio = np.divide(measured, expected, out=np.zeros(len(expected)), where=expected > 0)
        result = result * (response.T @ ratio)
    return result


def t_distribution_unfolded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's elastic |t| distribution with the angular resolution removed.

    How far a bin spreads is taken from the |t| that the two arms give
    alone.  Events are counted per bin and bin of either arm; only that table,
    at most 201 by 201 rows per dataset, is unfolded.
    """

    def t_bin(t: Column) -> Column:
        return F.when(t >= 1, 200).otherwise(F.floor(200 * t)).cast("long")

    arm_t = [
        F.pow("beam_momentum", F.lit(2)) * (F.pow(f"{arm}_th_x", F.lit(2)) + F.pow(f"{arm}_th_y", F.lit(2))) for arm in ("left", "right")
    ]
    events = elastic_sample(spark, tables_dir).select("dataset", "t", F.explode(F.array(*arm_t)).alias("arm_t"))
    known = F.when(~F.isnan("t"), t_bin(F.col("t")))
    counts = events.groupBy("dataset", known.alias("k"), F.when(known.isNotNull(), t_bin(F.col("arm_t"))).alias("i")).agg(F.count("*").alias("n"))

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        table = table.filter(pc.is_valid(table["k"]))
        seen = np.zeros((201, 201))
        seen[table["i"].to_numpy(), table["k"].to_numpy()] = table["n"].to_numpy()
        twice = seen.sum(0)
        response = np.divide(seen, twice, out=np.zeros_like(seen), where=twice > 0)
        entries = (twice / 2).astype(np.int64)
        return pa.table({
            "dataset": pa.array([key[0].as_py()] * 201, pa.string()), "bin": np.arange(201), "entries": entries, "unfolded": unfold(entries, response),
        })

    solved = counts.groupBy("dataset").applyInArrow(solve, "dataset string, bin long, entries long, unfolded double")
    return solved.select(
        "dataset", "bin", (F.col("bin") / 200).alias("low"), F.when(F.col("bin") < 200, (F.col("bin") + 1) / 200).alias("high"), "entries", "unfolded"
    )


def optics_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optics of each dataset and pot that best match its hits to the tracks of elastic events.

    Vertex and angles come from the pot's two partners in its arm.  So that
    their errors do not bias the fit, its residuals are made independent of
    vertex and angles of the opposite arm.  That takes seven sums per dataset
    and pot and one small solve.
    """
    pots = DIAGONAL_POTS
    optics = table_in(spark, tables_dir, "optics").groupBy("dataset").agg(*(
        F.max(F.when(F.col("pot_id") == pot, F.struct("v_x", "L_x", "L_y"))).alias(f"o_{role}") for role, pot in pots.items()
    ))
    hits = " and ".join(f"{r}.valid and {r}.x is not null and not isnan({r}.x) and {r}.y is not null and not isnan({r}.y)" for r in pots)
    events = elastic_sample(spark, tables_dir).where(hits).join(bounded_broadcast(optics), "dataset")

    probes = []
    for role, pot in pots.items():
        sign = "-1e0" if pot in LEFT_POTS else "1e0"
        a, b = (r for r in pots if r[0] == role[0] and r != role)
        other = "right" if role[0] == "L" else "left"
        det = f"(o_{a}.v_x * o_{b}.L_x - o_{b}.v_x * o_{a}.L_x)"
        probes.append(
            f"struct({pot} as pot_id, {role}.x as x, {role}.y as y, {other}_vtx_x as v, {other}_th_x as h, {other}_th_y as g,"
            f" try_divide({a}.x * o_{b}.L_x - {b}.x * o_{a}.L_x, {det}) as vtx,"
            f" try_divide(o_{a}.v_x * {b}.x - o_{b}.v_x * {a}.x, {det}) as sth,"
            f" (try_divide({a}.y, o_{a}.L_y) + try_divide({b}.y, o_{b}.L_y)) / 2 as sth_y, {sign} as sign)"
        )
    # `sth` is s*th, which is what both the angle and the hit depend on.
    rows = events.select("dataset", F.expr(f"inline(array({', '.join(probes)}))"))
    sums = rows.groupBy("dataset", "pot_id").agg(F.count("*").alias("events"), *(
        F.expr(f"sum({p} * {q})").alias(f"{p}_{q}")
        for p, q in (("v", "vtx"), ("v", "sth"), ("v", "x"), ("h", "vtx"), ("h", "sth"), ("h", "x"), ("g", "sth_y"), ("g", "y"))
    ))
    det = "v_vtx * h_sth - v_sth * h_vtx"
    solvable = f"events >= 2 and abs({det}) > 1e-12 * (abs(v_vtx * h_sth) + abs(v_sth * h_vtx)) and g_sth_y <> 0"
    return sums.select(
        "dataset", "pot_id", "events", F.expr(f"if({solvable}, (v_x * h_sth - h_x * v_sth) / ({det}), null)").alias("v_x"),
        F.expr(f"if({solvable}, (h_x * v_vtx - v_x * h_vtx) / ({det}), null)").alias("L_x"),
        F.expr(f"if({solvable}, g_y / g_sth_y, null)").alias("L_y"),
    )


def alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_no, pot_id, shift, tilt``: the line ``x = shift + tilt*y`` through each pot's hits of elastic events.

    Fewer than two hits, or a single value of y, give no row.
    """
    hits = F.expr("inline(array(" + ", ".join(f"struct({pot} as pot_id, {r}.valid as valid, {r}.x as x, {r}.y as y)" for r, pot in DIAGONAL_POTS.items()) + "))")
    rows = elastic_sample(spark, tables_dir).select("run_no", hits)
    rows = rows.where("valid and x is not null and y is not null and not isnan(x) and not isnan(y)")
    lines = rows.groupBy("run_no", "pot_id").agg(
        F.regr_intercept("x", "y").alias("shift"), F.regr_slope("x", "y").alias("tilt"), F.min("y").alias("low"), F.max("y").alias("high")
    )
    return lines.where("low < high").drop("low", "high")


def align_events(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Horizontal hits of every distilled event, corrected for each pot's shift and rotation in its run.

    The corrections are written as a table to ``output``, by default a new
    folder of the workspace.
    """
    lines = write_and_read(alignment(spark, tables_dir), output or fresh_folder(spark, "alignment"))
    wide = lines.groupBy("run_no").agg(*(
        F.max(F.when(F.col("pot_id") == pot, F.struct("shift", "tilt"))).alias(f"line_{role}") for role, pot in DIAGONAL_POTS.items()
    ))
    events = distilled(spark, tables_dir).join(bounded_broadcast(wide), "run_no", "left")
    return events.select("event_id", "file_id", "run_no", *(
        F.expr(f"if({r}.valid, {r}.x - line_{r}.shift - line_{r}.tilt * {r}.y, null)").alias(f"{r}_x") for r in DIAGONAL_POTS
    ))
