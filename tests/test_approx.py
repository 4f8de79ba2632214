"""Approximate quantiles and distinct counts stay inside their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from meterlytics.plans import feed_jobs, rollup_jobs


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in (min(ranks), max(ranks))) or (
        bool(ranks) and min(ranks) - slack <= target <= max(ranks) + slack
    )


def test_hourly_energy_quantiles(spark, data_dirs):
    d = data_dirs["sf0.01"]
    hours = defaultdict(list)
    for r in rollup_jobs.rollup_hourly(spark, d).select("meter_id", "energy_wh").collect():
        hours[r.meter_id].append(r.energy_wh)
    for r in rollup_jobs.approx_hourly_energy_quantiles(spark, d).collect():
        vals = hours[r.meter_id]
        assert r.n_hours == len(vals)
        for q, got in ((0.5, r.p50_wh), (0.9, r.p90_wh), (0.99, r.p99_wh)):
            assert _rank_ok(vals, q, got), (r.meter_id, q)


def test_feed_delay_quantiles(spark, data_dirs):
    d = data_dirs["sf0.01"]
    feed = spark.read.parquet(f"{d}/meter_feed.parquet").collect()
    delays = defaultdict(list)
    for m in feed:
        delays[m.ts.date()].append((m.received_at - m.ts).total_seconds())
    for r in feed_jobs.approx_feed_delay_quantiles(spark, d).collect():
        vals = delays[r.date]
        assert r.n_messages == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_delay_s) and _rank_ok(vals, 0.99, r.p99_delay_s)


def test_reporting_meters_within_five_percent(spark, data_dirs):
    d = data_dirs["sf0.01"]
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in feed_jobs.all_readings(spark, d).select("meter_id", "ts").collect():
        exact[r.ts.date()].add(r.meter_id)
        counts[r.ts.date()] += 1
    got = feed_jobs.approx_reporting_meters_daily(spark, d).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        assert r.n_readings == counts[r.date]
        assert abs(r.n_meters - len(exact[r.date])) <= max(1, 0.05 * len(exact[r.date]))
