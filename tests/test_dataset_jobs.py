"""Jobs on runs and datasets, on made-up rows with answers worked out by hand."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from support import event_row, events_frame, track

from diffract.operators.cuts import attach_cuts, standard_cuts
from diffract.operators.kinematics import reconstruct
from diffract.operators.lookup import MAX_BROADCAST_BYTES, estimated_bytes
from diffract.operators.selection import distill
from diffract.plans import analysis, calibration

POTS = {5: track(x=1.0, y=2.0), 21: track(x=1.0, y=2.0), 25: track(x=1.1, y=2.1), 104: track(), 120: track(x=1.0, y=-2.0), 124: track(x=1.1, y=-2.1)}


def test_rate_fills_gaps_of_any_length(spark, tmp_path):
    times = [1444880000, 1444880000, 1444880003, 1444880003 + 320_000]
    rows = [event_row(i, timestamp=t, pots=POTS) for i, t in enumerate(times)] + [event_row(9, run_no=None, timestamp=5, pots=POTS)]
    events_frame(spark, rows).write.parquet(f"{tmp_path}/rp_events.parquet")
    rate = calibration.event_rate_per_run(spark, str(tmp_path)).cache()
    origin = 1444860000
    assert rate.count() == 320_004 + 1
    found = {(r.run_no, r.second + origin, r.events) for r in rate.where("events > 0").collect()}
    assert found == {(10401, times[0], 2), (10401, times[2], 1), (10401, times[3], 1), (None, 5, 1)}


def test_every_cut_of_the_table_applies(spark, sf001, tmp_path):
    for name in ("rp_events", "runs", "datasets", "optics"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    cuts = spark.read.parquet(f"{sf001}/cut_params.parquet").where("dataset <> 'DS3'")
    impossible = cuts.where("dataset = 'DS2' and cut_id = 1").withColumns({"cut_id": F.lit(3), "si": F.lit(-1.0)})
    cuts.unionByName(impossible).write.parquet(f"{tmp_path}/cut_params.parquet")
    count = lambda folder: {
        r.dataset: r.n for r in calibration.t_distribution_per_dataset(spark, folder).groupBy("dataset").agg(F.sum("entries").alias("n")).collect()
    }
    before, after = count(sf001), count(str(tmp_path))
    assert before["DS1"] > 0 and after == {"DS1": before["DS1"]}


def test_lookup_size_is_that_of_its_tables(spark, tmp_path):
    runs = spark.range(10_000).selectExpr("cast(id as int) run_no", "cast(id % 3 as string) dataset")
    runs.write.parquet(f"{tmp_path}/runs")
    runs = spark.read.parquet(f"{tmp_path}/runs")
    joined = runs.join(runs.groupBy("dataset").count(), "dataset").join(runs.select("run_no"), "run_no")
    assert 0 < estimated_bytes(joined) < MAX_BROADCAST_BYTES / 50


def test_cut_records(spark):
    missing = POTS | {21: track(x=None, y=2.0)}
    events = reconstruct(distill(events_frame(spark, [event_row(1, pots=POTS), event_row(2, pots=missing)])))
    good, null = attach_cuts(standard_cuts(events)).orderBy("event_id").collect()
    record = good["cut1_record"]
    residual = record.params.a * record.cqa + record.params.b * record.cqb + record.params.c
    assert abs(residual - good.r1) < 1e-15 and null["cut1_record"] is None and null["cut7_record"] is None


def test_cut_records_agree_with_the_flags(spark, odd):
    residual = "abs(cut1.params.a * cut1.cqa + cut1.params.b * cut1.cqb + cut1.params.c) <= 4 * cut1.params.si"
    passing = analysis.cut_records(spark, odd).where(f"not isnan(cut1.cqa) and not isnan(cut1.cqb) and {residual}").count()
    assert passing == analysis.flag_standard_cuts(spark, odd).where("cut1").count() > 0


def test_rate_by_luminosity(spark, sf001, tmp_path):
    events_frame(spark, [event_row(i, timestamp=t, pots=POTS) for i, t in enumerate((100, 100, 101, 103, None))]).write.parquet(f"{tmp_path}/rp_events.parquet")
    shutil.copy(f"{sf001}/runs.parquet", tmp_path)
    readings = [(10401, 100, 4.0), (10401, 101, 0.0), (10401, 102, 2.0), (77, 100, float("nan"))]
    spark.createDataFrame(readings, "run_no int, second long, luminosity double").write.parquet(f"{tmp_path}/luminosity.parquet")
    found = {(r.run_no, r.second): r for r in calibration.luminosity_normalised_rate(spark, str(tmp_path)).collect()}
    assert {k: (r.all_events, r.all_per_luminosity) for k, r in found.items()} == {
        (10401, 100): (2, 0.5), (10401, 101): (1, None), (10401, 102): (0, 0.0), (10401, 103): (1, None), (77, 100): (0, None)
    }
    assert found[77, 100].fill_no is None and found[10401, 103].luminosity is None
