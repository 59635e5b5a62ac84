"""The elastic physics jobs against plain Python over the same tables, event by event."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from diffract.config import ALL_POTS, DEFAULT_OPTICS, LEFT_POTS, pot_column
from diffract.operators.acceptance import is_visible, visible_region, visible_share
from diffract.plans import elastic

ROLES = {"L_1_F": 5, "L_2_N": 21, "L_2_F": 25, "R_1_F": 104, "R_2_N": 120, "R_2_F": 124}
PROBES = {21: 25, 25: 21, 120: 124, 124: 120}


@pytest.fixture(scope="module", params=["odd", "sf01"])
def folder(request):
    return request.getfixturevalue(request.param)


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def finite(*values) -> bool:
    return all(v is not None and not math.isnan(v) for v in values)


@cache
def events(folder: str) -> list[dict]:
    """One row per event of a known run, with its pots."""
    runs = {r["run_no"]: r["dataset"] for r in table(folder, "runs")}
    kept = {}
    for row in table(folder, "rp_events"):
        info = row["event_info_"]
        if info and info["timestamp"] is not None and info["run_no"] in runs:
            old = kept.get(row["event_id"])
            if old is None or row["file_id"] < old["file_id"]:
                pots = {p: row[pot_column(p)] or dict.fromkeys(("valid", "x", "y")) for p in ALL_POTS}
                kept[row["event_id"]] = {**row, "run": info["run_no"], "second": info["timestamp"], "dataset": runs[info["run_no"]], "pots": pots}
    return [kept[k] for k in sorted(kept)]


def is_distilled(pots) -> bool:
    sides = [[pots[p]["valid"] for p in side] for side in ((5, 21, 25), (104, 120, 124))]
    return all(None not in s and sum(s) >= 2 and s[1] and s[2] for s in sides)


def optics(folder: str, dataset: str | None) -> dict:
    if dataset is None:
        return {p: (o.v_x, o.L_x, o.v_y, o.L_y) for r, p in ROLES.items() for o in [DEFAULT_OPTICS.role(r)]}
    return {r["pot_id"]: (r["v_x"], r["L_x"], r["v_y"], r["L_y"]) for r in table(folder, "optics") if r["dataset"] == dataset}


def arm(pots, near, far, o) -> dict:
    """th_x, th_y, vtx_x, vtx_y from two pots of one arm."""
    s = -1 if near in LEFT_POTS else 1
    (vn, ln, wn, hn), (vf, lf, wf, hf) = o[near], o[far]
    n, f = pots[near], pots[far]
    det = vn * lf - vf * ln
    return {
        "th_x": s * (vn * f["x"] - vf * n["x"]) / det, "vtx_x": (n["x"] * lf - f["x"] * ln) / det,
        "th_y": s * (n["y"] / hn + f["y"] / hf) / 2, "vtx_y": (n["y"] * hf - f["y"] * hn) / (wn * hf - wf * hn),
    }


def passes_cuts(folder, dataset, left, right) -> bool:
    values = {f"left.{k}": v for k, v in left.items()} | {f"right.{k}": v for k, v in right.items()}
    values |= {"double.th_x": (left["th_x"] + right["th_x"]) / 2, "right.vtx_x - left.vtx_x": right["vtx_x"] - left["vtx_x"]}
    cuts = [c for c in table(folder, "cut_params") if c["dataset"] == dataset]
    return bool(cuts) and all(abs(c["a"] * values[c["qa"]] + c["b"] * values[c["qb"]] + c["c"]) <= 4 * c["si"] for c in cuts)


@cache
def sample(folder: str) -> list[dict]:
    """Elastic events with each dataset's optics."""
    momentum = {d["dataset"]: d["beam_momentum"] for d in table(folder, "datasets")}
    found = []
    for e in events(folder):
        if is_distilled(e["pots"]) and all(e["pots"][p][a] is not None for p in PROBES for a in "xy"):
            o = optics(folder, e["dataset"])
            left, right = arm(e["pots"], 21, 25, o), arm(e["pots"], 120, 124, o)
            if passes_cuts(folder, e["dataset"], left, right):
                x, y = ((left[k] + right[k]) / 2 for k in ("th_x", "th_y"))
                p = momentum[e["dataset"]]
                found.append({**e, "left": left, "right": right, "x": x, "y": y, "t": p * p * (x * x + y * y), "p": p, "o": o})
    return found


def sampled_share(folder, o, th, steps=200_000) -> float:
    phi = (np.arange(steps) + 0.5) * 2 * np.pi / steps
    return np.mean(seen(folder, o, th * np.cos(phi), th * np.sin(phi)))


def seen(folder, o, x, y):
    ok = np.ones(np.shape(x), bool)
    for r in table(folder, "pot_limits"):
        if r["pot_id"] in PROBES:
            s = -1 if r["pot_id"] in LEFT_POTS else 1
            hx, hy = s * o[r["pot_id"]][1] * x, s * o[r["pot_id"]][3] * y
            ok &= (hx >= r["x_min"]) & (hx <= r["x_max"]) & (hy >= r["y_min"]) & (hy <= r["y_max"])
    return ok


def test_visible_share_equals_a_sampled_circle(spark, sf01):
    o = optics(sf01, None)
    pots = spark.createDataFrame([(p, o[p][1], o[p][3]) for p in PROBES], "pot_id int, L_x double, L_y double")
    region = visible_region(pots, spark.read.parquet(f"{sf01}/pot_limits.parquet"), [])
    angles = [0.0, 1e-6, 2e-5, 3.1e-5, 5e-5, 8e-5, 1.2e-4, 2e-4, 1e-3]
    th = spark.createDataFrame([(a, 1.5) for a in angles], "th double, phi double")
    for r in th.withColumn("region", region.scalar()).select("th", visible_share().alias("share")).collect():
        assert r.share == pytest.approx(sampled_share(sf01, o, r.th), abs=2e-5)
    everything = visible_region(pots, spark.read.parquet(f"{sf01}/pot_limits.parquet").where("false"), [])
    rows = th.unionByName(spark.createDataFrame([(float("nan"), 0.0)], "th double, phi double")).withColumn("region", everything.scalar())
    found = rows.select("th", visible_share().alias("share"), is_visible().alias("seen")).collect()
    assert all(r.share == 1 and r.seen for r in found[:-1]) and not found[-1].seen


def test_edges_and_zero_optics_of_the_region(spark):
    pots = spark.createDataFrame([(21, 0.0, 2.0), (120, 4.0, 2.0)], "pot_id int, L_x double, L_y double")
    limits = spark.createDataFrame([(21, -1.0, 1.0, -6.0, 2.0), (120, -4.0, 8.0, -1.0, 9.0)], "pot_id int, x_min double, x_max double, y_min double, y_max double")
    assert tuple(visible_region(pots, limits, []).first().region) == (-1.0, 2.0, -0.5, 3.0)
    blind = visible_region(pots.where("pot_id = 21"), limits.withColumn("x_min", limits.x_max), [])
    row = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "th double, phi double").withColumn("region", blind.scalar())
    assert [r[0] for r in row.select(visible_share()).collect()] == [0.0, 0.0]


def cross_section(folder, without=None):
    """dataset -> (luminosity, bin -> [1/A of each event])."""
    runs = {r["run_no"]: r["dataset"] for r in table(folder, "runs") if r["run_no"] != without}
    light = {(r["run_no"], r["second"]): r["luminosity"] for r in table(folder, "luminosity") if r["luminosity"] is not None and r["luminosity"] > 0}
    with_cuts = {c["dataset"] for c in table(folder, "cut_params")} & {d["dataset"] for d in table(folder, "datasets")}
    lumi = defaultdict(float)
    for (run, _), value in light.items():
        if runs.get(run) in with_cuts:
            lumi[runs[run]] += value
    bins = {d: defaultdict(list) for d in lumi}
    for e in sample(folder):
        if e["run"] != without and (e["run"], e["second"]) in light and e["t"] < 1 and seen(folder, e["o"], e["x"], e["y"]):
            bins[e["dataset"]][math.floor(200 * e["t"])].append(1 / share_of(folder, e["dataset"], math.hypot(e["x"], e["y"])))
    return {d: (lumi[d], bins[d]) for d in lumi}


@cache
def share_of(folder, dataset, th):
    return sampled_share(folder, optics(folder, dataset), th, 20_000)


def plain_fit(lumi, bins):
    used = [(b, w) for b, w in bins.items() if 10 <= b < 40]
    if len(used) < 2:
        return None
    t, y = np.array([(b + 0.5) / 200 for b, _ in used]), np.log([sum(w) / (lumi * 0.005) for _, w in used])
    weight = [sum(w) / math.sqrt(sum(v * v for v in w)) for _, w in used]
    slope, log_0 = np.polyfit(t, y, 1, w=weight)
    return -slope, math.exp(log_0), math.exp(log_0) / -slope if slope < 0 else None


def test_cross_section_and_slope(spark, folder):
    want = cross_section(folder)
    found = elastic.differential_cross_section(spark, folder).collect()
    assert len(found) == 200 * len(want)
    for r in found:
        lumi, bins = want[r.dataset]
        weights = bins.get(r.bin, [])
        assert r.events == len(weights)
        assert r.dsigma_dt == pytest.approx(sum(weights) / (lumi * 0.005), rel=3e-3)
        assert r.error == pytest.approx(math.sqrt(sum(w * w for w in weights)) / (lumi * 0.005), rel=3e-3)
    for r in elastic.elastic_slope_fit(spark, folder).collect():
        fit = plain_fit(*want[r.dataset])
        assert (r.slope is None) == (fit is None)
        if fit:
            assert (r.slope, r.dsigma_dt_0) == pytest.approx(fit[:2], rel=1e-2)
            assert r.sigma_elastic == pytest.approx(fit[2], rel=1e-2) if fit[2] else r.sigma_elastic is None


def test_slope_errors_leave_out_one_run(spark, sf01):
    lit = {r["run_no"] for r in table(sf01, "luminosity") if (r["luminosity"] or 0) > 0}
    runs = {r["run_no"]: r["dataset"] for r in table(sf01, "runs") if r["run_no"] in lit}
    fits = defaultdict(list)
    for run, dataset in runs.items():
        fits[dataset].append(plain_fit(*cross_section(sf01, run)[dataset]))
    whole = {r.dataset: r for r in elastic.elastic_slope_fit(spark, sf01).collect()}
    for r in elastic.elastic_slope_errors(spark, sf01).collect():
        values = np.array(fits[r.dataset])
        assert r.runs == len(values)
        errors = np.sqrt((r.runs - 1) * values.var(0))
        assert (r.slope_error, r.dsigma_dt_0_error, r.sigma_elastic_error) == pytest.approx(tuple(errors), rel=0.05)
        fit = whole[r.dataset]
        assert (r.slope, r.dsigma_dt_0, r.sigma_elastic) == pytest.approx((fit.slope, fit.dsigma_dt_0, fit.sigma_elastic), rel=1e-9)


def test_mixed_event_background(spark, folder):
    o, runs = optics(folder, None), defaultdict(list)
    for e in events(folder):
        if is_distilled(e["pots"]) and all(finite(e["pots"][p]["x"], e["pots"][p]["y"]) for p in PROBES):
            runs[e["run"]].append((arm(e["pots"], 21, 25, o), arm(e["pots"], 120, 124, o), e["dataset"]))
    with_cuts = {c["dataset"] for c in table(folder, "cut_params")}
    want = {}
    for run, rows in runs.items():
        if len(rows) > 1 and rows[0][2] in with_cuts:
            n, selected = len(rows), sum(passes_cuts(folder, d, left, right) for left, right, d in rows)
            mixed = sum(passes_cuts(folder, rows[i][2], rows[i][0], rows[(i + 1) % n][1]) for i in range(n))
            want[run] = (n, selected, mixed, pytest.approx(mixed * (n - selected) / (n - mixed)) if mixed < n else None)
    assert {r[0]: tuple(r[1:]) for r in elastic.mixed_event_background(spark, folder).collect()} == want


def test_pairs_reach_across_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(1, i * 7 % 1000, i * 7 % 1000) for i in range(1000)] + [(2, 5, 5), (3, 1, 1), (3, 9, 9)], "run int, id long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paired = elastic.paired_with_next(rows, "run", "id", ["v"], str(tmp_path)).collect()
        assert spark.read.parquet(f"{tmp_path}/blocks").where("run = 1").select("block").distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.run, r.id): r.next_v for r in paired} == {(1, i): (i + 1) % 1000 for i in range(1000)} | {(2, 5): 5, (3, 1): 9, (3, 9): 1}


def test_pot_efficiency(spark, folder):
    o, want = optics(folder, None), defaultdict(lambda: [0, 0])
    for e in events(folder):
        pots = e["pots"]
        for probe, partner in PROBES.items():
            opposite = [p for p in PROBES if p not in (probe, partner)]
            if all(pots[p]["valid"] and finite(pots[p]["y"]) for p in (partner, *opposite)):
                angle = {p: (-1 if p in LEFT_POTS else 1) * pots[p]["y"] / o[p][3] for p in (partner, *opposite)}
                if abs(angle[partner] - sum(angle[p] for p in opposite) / 2) <= 4 * 2.8e-6:
                    want[e["run"], probe][0] += 1
                    want[e["run"], probe][1] += bool(pots[probe]["valid"])
    found = {(r.run_no, r.pot_id): r for r in elastic.pot_efficiency_per_run(spark, folder).collect()}
    assert {k: [r.tags, r.found] for k, r in found.items()} == want
    assert all(r.efficiency == r.found / r.tags for r in found.values())


def test_unfolding(spark, folder):
    want = {}
    for dataset in {e["dataset"] for e in sample(folder)}:
        rows = [e for e in sample(folder) if e["dataset"] == dataset and finite(e["t"])]
        index = lambda t: min(200, math.floor(200 * t))
        m, share = np.zeros(201), np.zeros((201, 201))
        for e in rows:
            m[index(e["t"])] += 1
            for side in ("left", "right"):
                share[index(e["p"] ** 2 * (e[side]["th_x"] ** 2 + e[side]["th_y"] ** 2)), index(e["t"])] += 1
        share /= np.maximum(share.sum(0), 1)
        u = m.copy()
        for _ in range(4):
            q = share @ u
            u = np.array([u[k] * sum(share[i, k] * m[i] / q[i] for i in np.flatnonzero(q)) for k in range(201)])
        want |= {(dataset, k): (m[k], pytest.approx(u[k], rel=1e-9, abs=1e-12)) for k in range(201)}
    found = elastic.t_distribution_unfolded(spark, folder).collect()
    assert {(r.dataset, r.bin): (r.entries, r.unfolded) for r in found} == want


def test_unfolding_recovers_a_smeared_spectrum():
    draw = np.random.default_rng(5)  # made-up spectrum
    true, width = draw.exponential(0.1, 200_000), 0.02
    seen_t = np.abs(true + draw.normal(0, width, len(true)))
    count = lambda t: np.bincount(np.minimum(t // 0.02, 40).astype(int), minlength=41)
    response = np.array([count(np.abs((k + draw.random(20_000)) * 0.02 + draw.normal(0, width, 20_000))) / 20_000 for k in range(41)]).T
    before, after = (np.abs(x - count(true))[:15].sum() for x in (count(seen_t), elastic.unfold(count(seen_t), response)))
    assert after < 0.5 * before


def test_optics_fit(spark, folder):
    sums = defaultdict(list)
    for e in sample(folder):
        pots = e["pots"]
        if all(pots[p]["valid"] and finite(pots[p]["x"], pots[p]["y"]) for p in ROLES.values()):
            for probe in ROLES.values():
                near, far = (p for p in ROLES.values() if p != probe and (p in LEFT_POTS) == (probe in LEFT_POTS))
                own, other = arm(pots, near, far, e["o"]), e["right" if probe in LEFT_POTS else "left"]
                s = -1 if probe in LEFT_POTS else 1
                sums[e["dataset"], probe].append((other["vtx_x"], other["th_x"], other["th_y"], own["vtx_x"], s * own["th_x"], s * own["th_y"], pots[probe]["x"], pots[probe]["y"]))
    found = {(r.dataset, r.pot_id): r for r in elastic.optics_fit(spark, folder).collect()}
    assert set(found) == set(sums)
    for key, rows in sums.items():
        v, x, y, vtx, th_x, th_y, hit_x, hit_y = np.array(rows).T
        assert found[key].events == len(rows)
        if len(rows) > 2:
            want = np.linalg.solve([[v @ vtx, v @ th_x], [x @ vtx, x @ th_x]], [v @ hit_x, x @ hit_x])
            assert (found[key].v_x, found[key].L_x) == pytest.approx(tuple(want), rel=1e-6)
            assert found[key].L_y == pytest.approx(y @ hit_y / (y @ th_y), rel=1e-9)


def test_aligned_hits_average_zero(spark, folder):
    lines = {}
    for run in {e["run"] for e in sample(folder)}:
        for role, pot in ROLES.items():
            hits = [(e["pots"][pot]["y"], e["pots"][pot]["x"]) for e in sample(folder) if e["run"] == run and e["pots"][pot]["valid"]]
            hits = [h for h in hits if finite(*h)]
            if len({y for y, _ in hits}) > 1:
                lines[run, role] = np.polyfit(*np.array(hits).T, 1)
    pots = {(r["event_id"], r["file_id"]): r for r in table(folder, "rp_events")}
    found = elastic.align_events(spark, folder).collect()
    assert len(found) > 0
    for r in found:
        for role, pot in ROLES.items():
            hit, line, value = pots[r.event_id, r.file_id][pot_column(pot)], lines.get((r.run_no, role)), r[f"{role}_x"]
            if line is None or not hit or not hit["valid"] or hit["x"] is None or hit["y"] is None:
                assert value is None
            else:
                want = hit["x"] - line[1] - line[0] * hit["y"]
                assert value == pytest.approx(want, rel=1e-6, abs=1e-6, nan_ok=True)
