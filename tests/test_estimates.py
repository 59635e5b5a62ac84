"""Approximate and iterative jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from diffract.plans.monitoring import distinct_events_approx
from diffract.sources.events import events_in


def test_distinct_estimate_within_five_percent(spark, sf01):
    exact = {
        r.run_no: (r.rows, r.d)
        for r in events_in(spark, sf01)
        .groupBy(F.col("event_info_.run_no").alias("run_no"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("d"))
        .collect()
    }
    for r in distinct_events_approx(spark, sf01).collect():
        rows, d = exact[r.run_no]
        assert r.rows == rows
        assert abs(r.distinct_events - d) <= 0.05 * d


def _clip(u: np.ndarray, n_clip=3.0, max_rounds=50):
    kept = np.ones(len(u), dtype=bool)
    for rounds in range(1, max_rounds + 1):
        mu, sigma = u[kept].mean(), u[kept].std()
        new = np.abs(u - mu) <= n_clip * sigma
        if (new == kept).all():
            return mu, sigma, int(kept.sum()), rounds
        kept = new
    return mu, sigma, int(kept.sum()), max_rounds
