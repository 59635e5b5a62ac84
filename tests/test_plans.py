"""Physical plans: one scan, pushed-down filters, pruned columns, no Python evaluation."""

from __future__ import annotations

from diffract.plans.rates import diagonal_rate_comparison, rate_comparison_table
from diffract.sources.events import events_in


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf01):
    plan = plan_text(rate_comparison_table(events_in(spark, sf01)))
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan and "track_rp_21_.valid" in plan
    # Only the six pots of the diagonal and the event time are read.
    read_schema = plan[plan.index("ReadSchema"):]
    assert "track_rp_4_" not in read_schema.split("\n")[0] and "chi2ndf" not in read_schema.split("\n")[0]
    assert "trigger_data_" not in read_schema.split("\n")[0]


def test_diagonals_are_filtered_in_the_reader(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10000)
    try:
        plan = plan_text(diagonal_rate_comparison(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert plan.count("FileScan parquet") == 1
    pushed = plan[plan.index("PushedFilters"):].split("ReadSchema")[0]
    assert all(f"track_rp_{pot}_.valid" in pushed for pot in (20, 21, 24, 25, 120, 121, 124, 125)), pushed


def test_job_table_and_command_line(spark, sf001, tmp_path, capsys):
    from diffract.__main__ import main
    from diffract.jobs import JOBS

    assert len(JOBS) >= 63 and all(callable(f) for f in JOBS.values())
    assert main(["--list"]) == 0 and "rate_comparison" in capsys.readouterr().out
    out = tmp_path / "rate"
    assert main(["count_events", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 1


def test_rate_comparison_parameters(spark, odd):
    from pyspark.sql import functions as F

    from diffract.config import standard_cut
    from diffract.plans.rates import rate_comparison_table

    events = events_in(spark, odd)
    default = rate_comparison_table(events).agg(F.sum("cut1_events")).first()[0]
    same = rate_comparison_table(events, cut=standard_cut(1)).agg(F.sum("cut1_events")).first()[0]
    tighter = rate_comparison_table(events, cut=standard_cut(2)).agg(F.sum("cut1_events")).first()[0]
    assert same == default and tighter <= default
    other = rate_comparison_table(events, diagonal="d45t_56b").agg(F.sum("all_events")).first()[0]
    assert other >= 0
