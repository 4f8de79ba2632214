"""Backtest, billing and load jobs against hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import backtest, forecast, load, series
from meterlytics.plans import load_jobs
from tests.builders import readings_frame

DAILY = "meter_id string, period date, energy_wh double"


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_backtest_equals_a_forecast_from_each_prefix(spark):
    values = {"A": [1000.0, 1000.0, 1000.0, 1500.0, 700.0], "B": [500.0, 0.0, 300.0, 200.0], "C": [-400.0, -300.0, -500.0, -450.0], "D": [9.0]}
    rows = [(m, _day(2 * i), wh) for m, series_ in values.items() for i, wh in enumerate(series_)]
    daily = spark.createDataFrame(rows, DAILY)
    got = {(r.meter_id, r.period): r for r in backtest.forecast_backtest(series.period_changes(daily)).collect()}
    assert len(got) == sum(len(v) - 1 for v in values.values())
    for n in range(1, 5):
        prefix = daily.filter(F.col("period") < F.lit(_day(2 * n)))
        for want in forecast.forecast_next_day(series.series_params(series.period_changes(prefix))).collect():
            row = got.get((want.meter_id, _day(2 * n)))
            if row is None:
                continue
            assert row.n_periods == n
            assert row.forecast_kwh == (want.forecast_kwh and pytest.approx(want.forecast_kwh, rel=1e-9))
            assert row.actual_kwh == values[want.meter_id][n] / 1000
    assert got["A", _day(2)].forecast_kwh is None
    assert got["A", _day(4)].forecast_kwh == pytest.approx(1.0)


def test_backtest_writes_a_summary_for_each_meter(spark, tmp_path):
    daily = spark.createDataFrame([("A", _day(i), 1000.0 if i < 3 else 2000.0) for i in range(4)], DAILY)
    load_jobs.run_forecast_backtest(daily, str(tmp_path))
    (row,) = spark.read.parquet(os.path.join(str(tmp_path), "summary")).collect()
    assert (row.n_forecasts, row.share_low) == (2, 0.5)
    assert row.mean_shortfall_kwh == pytest.approx(0.5)


def test_equal_peak_hours_go_to_the_earliest_and_no_energy_has_no_share(spark):
    at = [dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 2, 8)]
    rows = [{"meter_id": m, "ts": t, "active_kw": 0.1 * k} for t in at for k, m in enumerate("ABC", 1)]
    rows.append({"meter_id": "A", "ts": dt.datetime(2024, 2, 1, 0), "active_kw": 0.0})
    got = load.coincident_peak(load.meter_hours(readings_frame(spark, rows))).collect()
    january = [r for r in got if r.month == 1]
    assert {(r.peak_date, r.peak_hour) for r in january} == {(dt.date(2024, 1, 2), 8)}
    assert sum(r.share for r in january) == pytest.approx(1.0)
    assert [r.share for r in got if r.month == 2] == [None]


def test_unusable_contracts_are_set_aside_and_the_last_signed_applies(spark, tmp_path):
    signed, start = dt.datetime(2023, 1, 1), dt.date(2024, 1, 1)
    contracts = spark.createDataFrame(
        [
            (1, "A", signed, start, None, " eur ", [2.0] * 24),
            (2, "A", signed, start, dt.date(2024, 1, 1), "usd", [3.0] * 24),
            (3, "A", dt.datetime(2024, 1, 1), start, None, "gbp", [9.0] * 23),
            (4, "A", dt.datetime(2024, 1, 1), start, None, "gbp", [9.0] * 23 + [None]),
            (5, "A", dt.datetime(2024, 1, 1), start, None, "gbp", None),
            (6, "A", dt.datetime(2024, 1, 1), start, None, "gbp", [float("nan")] * 24),
        ],
        "contract_id long, meter_id string, signed_at timestamp_ntz, valid_from date, valid_to date, currency string, rates array<double>",
    )
    times = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    readings = readings_frame(spark, [{"meter_id": "A", "ts": t, "sub1_wh": 1000.0} for t in times])
    got = load_jobs.run_monthly_bills(readings, contracts, str(tmp_path)).collect()
    assert {(r.year, r.currency, r.cost) for r in got} == {(2023, None, 4.0), (2024, "USD", 3.0), (2024, "EUR", 2.0)}
    aside = spark.read.parquet(os.path.join(str(tmp_path), "quarantine")).collect()
    assert {r.contract_id for r in aside} == {3, 4, 5, 6}
