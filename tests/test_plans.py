"""Plan checks: jobs stay JVM-side, windows are partitioned, scans read only needed columns."""

from __future__ import annotations

import pytest

from meterlytics.plans import feed_jobs, forecast_jobs, ingest_jobs, quality_jobs, rollup_jobs

JOBS = [
    rollup_jobs.rollup_hourly,
    rollup_jobs.rollup_monthly,
    rollup_jobs.outage_revenue_loss,
    rollup_jobs.top_meters_by_month,
    rollup_jobs.approx_hourly_energy_quantiles,
    forecast_jobs.forecast_next_day,
    forecast_jobs.forecast_peak_load,
    forecast_jobs.forecast_horizon,
    forecast_jobs.fleet_next_day,
    feed_jobs.all_readings,
    feed_jobs.feed_gaps,
    feed_jobs.feed_redeliveries,
    feed_jobs.region_daily_demand,
    quality_jobs.missing_value_runs,
    quality_jobs.file_quality_report,
    quality_jobs.meter_coverage,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, data_dirs, job):
    plan = _plan(job(spark, data_dirs["sf0.001"]))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, data_dirs):
    plan = _plan(ingest_jobs.drop_missing(spark, data_dirs["sf0.001"]))
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(feed_jobs.feed_lateness_report(spark, data_dirs["sf0.001"]))
    read = plan.split("ReadSchema")[1].split("\n")[0]
    assert "active_kw" not in read and "received_at" in read
