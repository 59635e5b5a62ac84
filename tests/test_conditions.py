"""Ranges of constant rate and luminosity readings against exhaustive search."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from support import event_row, events_frame, track

from diffract.plans import analysis, conditions
from diffract.plans.conditions import constant_ranges
from diffract.sources.events import EVENT_SCHEMA, scan_events
from diffract.streaming.jobs import event_stream


def every_division(counts):
    """The best division of a short series, of all that there are."""
    t = len(counts)

    @cache
    def best(start):
        options = []
        for end in range(start + 1, t + 1):
            n = sum(counts[start:end])
            score, rest = best(end) if end < t else (0.0, ())
            options.append((score + (n * math.log(n / (end - start)) if n else 0) - 2 * math.log(t), ((start, end - 1, n), *rest)))
        top = max(score for score, _ in options)
        return min(((s, r) for s, r in options if s >= top - 1e-9), key=lambda o: (len(o[1]), [r[1] for r in o[1]]))

    return list(best(0)[1])


def test_ranges_equal_exhaustive_search():
    draw = np.random.default_rng(11)
    for _ in range(150):
        counts = np.concatenate([draw.poisson(rate, draw.integers(1, 12)) for rate in draw.choice([0, 0.3, 3, 20], 4)])
        counts[[0, -1]] += 1
        seconds = np.flatnonzero(counts)
        assert constant_ranges(seconds + 1000, counts[seconds]) == [(a + 1000, b + 1000, n) for a, b, n in every_division(tuple(counts.tolist()))]
    assert constant_ranges(np.array([5]), np.array([3])) == [(5, 5, 3)]


def test_planted_changes_of_rate_are_found():
    draw = np.random.default_rng(2)  # made-up rates
    steady, changing = draw.poisson(5, 3000), np.concatenate([draw.poisson(5, 1500), np.zeros(700, int), draw.poisson(9, 800)])
    assert len(constant_ranges(np.flatnonzero(steady), steady[steady > 0])) == 1
    found = constant_ranges(np.flatnonzero(changing), changing[changing > 0])
    assert len(found) == 3 and abs(found[0][1] - 1499) < 5 and abs(found[1][1] - 2199) < 5


def test_ranges_cover_each_run_and_count_events_once(spark, sf01):
    found = conditions.stable_rate_ranges(spark, sf01).orderBy("run_no", "first_second").collect()
    for a, b in zip(found, found[1:]):
        assert a.run_no != b.run_no or (b.first_second == a.last_second + 1 and a.rate != b.rate)
    distilled = {r.event_id: r.run_no for r in analysis.distill_events(spark, sf01).where("timestamp is not null and run_no is not null").collect()}
    runs = {r["run_no"] for r in pq.read_table(f"{sf01}/runs.parquet").to_pylist()}
    total = Counter()
    for r in found:
        total[r.run_no] += r.events
    assert total == Counter(run for run in distilled.values() if run in runs)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_every_event_has_its_latest_reading(spark, folder, request):
    folder = request.getfixturevalue(folder)
    runs = {r["run_no"]: (r["fill_no"], r["beta_star_m"]) for r in pq.read_table(f"{folder}/runs.parquet").to_pylist()}
    readings = {
        (r["run_no"], r["second"]): r["luminosity"] for r in pq.read_table(f"{folder}/luminosity.parquet").to_pylist()
        if r["luminosity"] is not None and not math.isnan(r["luminosity"])
    }
    found = conditions.events_with_conditions(spark, folder).collect()
    assert len(found) == analysis.distill_events(spark, folder).count() > 0
    for r in found:
        at = None if r.second is None else next((s for s in range(r.second, r.second - 31, -1) if (r.run_no, s) in readings), None)
        assert (r.reading_second, r.luminosity) == ((at, readings[r.run_no, at]) if at is not None else (None, None))
        assert (r.fill_no, r.beta_star_m) == runs.get(r.run_no, (None, None))


def test_readings_hold_for_thirty_seconds_and_until_the_next(spark):
    rows = [(1, 100, 1.0), (1, 103, None), (1, 105, 0.0), (1, 200, 2.0), (2, 101, 9.0), (1, 106, float("nan"))]
    held = conditions.reading_per_second(spark.createDataFrame(rows, "run_no int, second long, luminosity double"))
    want = {s: 100 for s in range(100, 105)} | {s: 105 for s in range(105, 136)} | {s: 200 for s in range(200, 231)}
    assert {r.second: r.reading_second for r in held.where("run_no = 1").collect()} == want


@pytest.mark.parametrize("order", [("a", "b", "c"), ("c", "b", "a")])
def test_one_file_without_a_column_is_an_error(spark, tmp_path, order):
    rows = events_frame(spark, [event_row(i, pots={21: track()}) for i in range(3)]).coalesce(1)
    for name in order[:-1]:
        rows.write.parquet(f"{tmp_path}/{name}")
    paths = [f"{tmp_path}/{name}" for name in sorted(order[:-1])]
    assert scan_events(spark, paths).count() == 6
    rows.drop("track_rp_21_").write.parquet(f"{tmp_path}/{order[-1]}")
    with pytest.raises(ValueError, match=rf"/{order[-1]}/part-.*track_rp_21_"):
        scan_events(spark, [f"{tmp_path}/{name}" for name in sorted(order)])
    with pytest.raises(ValueError, match="track_rp_21_"):
        event_stream(spark, f"{tmp_path}/*")


def test_columns_named_in_the_path_and_other_formats_are_found(spark, tmp_path):
    rows = events_frame(spark, [event_row(i, file_id=i) for i in range(3)])
    rows.write.partitionBy("file_id").parquet(f"{tmp_path}/by_file")
    assert scan_events(spark, f"{tmp_path}/by_file").select(*EVENT_SCHEMA.names).count() == 3
    rows.repartition(2).write.orc(f"{tmp_path}/orc")
    assert scan_events(spark, f"{tmp_path}/orc", "orc").count() == 3
