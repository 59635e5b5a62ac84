"""Selection: diagonals, validity patterns, NULL flags and missing columns."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from support import event_row, events_frame, track
from diffract.config import DIAGONALS
from diffract.operators.selection import distill, distill_diagonals, select_diagonal
from diffract.sources.events import EVENT_SCHEMA, scan_events


def test_all_64_validity_patterns(spark):
    rows = []
    pots = DIAGONALS["d45b_56t"]
    for i, flags in enumerate(itertools.product([False, True], repeat=6)):
        rows.append(event_row(i, pots={p: track(v) for p, v in zip(pots, flags)}))
    kept = distill(events_frame(spark, rows)).collect()
    # Only the patterns with all four 2_N and 2_F pots valid survive.
    assert len(kept) == 4
    for r in kept:
        assert r.L_2_N.valid and r.L_2_F.valid and r.R_2_N.valid and r.R_2_F.valid


def test_null_flag_in_far_pot_of_arm_drops_row(spark):
    pots = dict(zip(DIAGONALS["d45b_56t"], [track(None), track(), track(), track(), track(), track()]))
    assert distill(events_frame(spark, [event_row(1, pots=pots)])).count() == 0


def test_null_pot_struct_drops_row(spark):
    pots = dict(zip(DIAGONALS["d45b_56t"], [track(), track(), track(), None, track(), track()]))
    assert distill(events_frame(spark, [event_row(1, pots=pots)])).count() == 0


def test_all_valid_kept_with_rebased_time(spark):
    pots = {p: track() for p in DIAGONALS["d45b_56t"]}
    row = distill(events_frame(spark, [event_row(7, timestamp=1444860000 + 20900, pots=pots)])).first()
    assert row.timestamp == 20900 and row.raw_timestamp == 1444880900 and row.run_no == 10401


def test_null_event_info_keeps_row_with_null_time(spark):
    pots = {p: track() for p in DIAGONALS["d45b_56t"]}
    row = distill(events_frame(spark, [event_row(7, pots=pots, event_info=False)])).first()
    assert row.timestamp is None and row.run_no is None


def test_unknown_diagonal_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown diagonal"):
        select_diagonal(events_frame(spark, [event_row(1)]), "d99")


def test_missing_pot_column_is_named(spark):
    df = events_frame(spark, [event_row(1)]).drop("track_rp_120_")
    with pytest.raises(ValueError, match="track_rp_120_"):
        distill(df)


def test_each_diagonal_keeps_its_own_pots(spark):
    rows = [event_row(i, pots={p: track() for p in pots}) for i, pots in enumerate(DIAGONALS.values())]
    got = {
        r.diagonal: r.n
        for r in distill_diagonals(events_frame(spark, rows), DIAGONALS).groupBy("diagonal").agg(
            F.count(F.lit(1)).alias("n")
        ).collect()
    }
    # A row with only one diagonal's six pots valid is kept by that diagonal alone.
    assert got == {name: 1 for name in DIAGONALS}


def test_scan_rejects_missing_column_and_tolerates_extras(spark, tmp_path):
    df = events_frame(spark, [event_row(1)])
    extra = tmp_path / "extra"
    df.withColumn("extra_field", F.lit(1)).write.parquet(str(extra))
    assert scan_events(spark, str(extra)).schema == EVENT_SCHEMA
    missing = tmp_path / "missing"
    df.drop("track_rp_4_").write.parquet(str(missing))
    with pytest.raises(ValueError, match="track_rp_4_"):
        scan_events(spark, str(missing))


def test_scan_reads_several_folders(spark, tmp_path):
    first, second = str(tmp_path / "run_a"), str(tmp_path / "run_b")
    events_frame(spark, [event_row(1), event_row(2)]).write.parquet(first)
    events_frame(spark, [event_row(3)]).write.parquet(second)
    assert scan_events(spark, [first, second]).count() == 3
    assert scan_events(spark, first).count() == 2
