"""Text outputs and the whole batch job: exact round trips, order, and refusal to overwrite."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlytics.plans import forecast_jobs, report, rollup_jobs
from meterlytics.schema import DEFAULT_SEED
from meterlytics.sources import tables, text_results


def test_metric_round_trip_is_exact_and_never_overwrites(spark, data_dirs):
    d = data_dirs["sf0.001"]
    loss = rollup_jobs.outage_revenue_loss(spark, d).select("meter_id", F.col("loss_per_day").alias("value"))
    extra = spark.createDataFrame([("NULLMETER", None), ("TINY", 1.25e-7)], "meter_id string, value double")
    values = loss.unionByName(extra)
    out = os.path.join(tempfile.mkdtemp(prefix="meterlytics-test-"), "outage_loss")
    text_results.write_metric(values, out)
    back = {r.meter_id: r.value for r in text_results.read_metric(spark, out).collect()}
    expected = {r.meter_id: r.value for r in values.collect() if r.value is not None}
    assert back.keys() == expected.keys()
    for k, v in expected.items():
        assert back[k] == pytest.approx(v, rel=1e-15)
    with pytest.raises(AnalysisException):
        text_results.write_metric(values, out)


def test_horizon_lines_are_in_date_order(spark, data_dirs):
    d = data_dirs["sf0.001"]
    horizon = forecast_jobs.forecast_horizon(spark, d)
    out = os.path.join(tempfile.mkdtemp(prefix="meterlytics-test-"), "horizon")
    text_results.write_horizon(horizon, out)
    rows = text_results.read_horizon(spark, out).collect()
    per_meter = {}
    for r in rows:
        per_meter.setdefault(r.meter_id, []).append(r)
    written = {(r.meter_id, r.week, r.day): r.forecast_kwh for r in horizon.collect()}
    for meter, lines in per_meter.items():
        lines.sort(key=lambda r: r.seq)
        assert [r.seq for r in lines] == list(range(1, 365))
        assert [r.forecast_date for r in lines] == sorted(r.forecast_date for r in lines)
        assert [(r.week, r.day) for r in lines] == [(w, dd) for w in range(52) for dd in range(7)]
        for r in lines:
            exp = written[(meter, r.week, r.day)]
            assert (r.forecast_kwh is None) == (exp is None)
            if exp is not None:
                assert r.forecast_kwh == pytest.approx(exp, rel=1e-15)
    text = open(next(os.path.join(root, f) for root, _, files in os.walk(out) for f in files if f.endswith(".csv"))).readline()
    fields = text.rstrip("\n").split(",")
    assert len(fields) == 4 and dt.datetime.strptime(fields[3], "%d/%m/%Y")


def test_energy_report_agrees_with_the_single_jobs(spark, data_dirs):
    d = data_dirs["sf0.001"]
    out = os.path.join(tempfile.mkdtemp(prefix="meterlytics-test-"), "run")
    summary = {r.meter_id: r for r in report.run_energy_report(spark, tables.meter_lines(spark, d), out).collect()}
    loss = {r.meter_id: r.loss_per_day for r in rollup_jobs.outage_revenue_loss(spark, d).collect()}
    nd = {r.meter_id: r.forecast_kwh for r in forecast_jobs.forecast_next_day(spark, d).collect()}
    assert summary.keys() == loss.keys()
    for m, r in summary.items():
        assert r.loss_per_day == pytest.approx(loss[m], rel=1e-12)
        assert (r.next_day_kwh is None) == (nd[m] is None)
        if nd[m] is not None:
            assert r.next_day_kwh == pytest.approx(nd[m], rel=1e-12)
        assert r.horizon_days == 364
    for folder in ("outage_loss", "peak_weekday", "peak_weekend", "next_day", "horizon", "readings", "quarantine"):
        assert os.path.isdir(os.path.join(out, folder))
    with pytest.raises(AnalysisException):
        report.run_energy_report(spark, tables.meter_lines(spark, d), out)
    assert DEFAULT_SEED == 42
