"""Series statistics and forecasts: hand-checked values, degenerate series and draw bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterlytics.functions.draws import constant_draw, constant_paths, hashed_paths
from meterlytics.operators import forecast, rollups, series
from meterlytics.plans import feed_jobs, forecast_jobs, rollup_jobs
from tests.builders import readings_frame

CASE_D_KW = [60.0, 120.0, 60.0, 90.0]
CASE_D_HORIZON = [1.797577, 1.787907, 1.715015, 1.595452, 1.446090, 1.281810, 1.114504]


def _daily_params(spark, kws, start=dt.date(2024, 1, 1), meter="M1"):
    rows = [
        {"meter_id": meter, "ts": dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12, 0)), "active_kw": kw}
        for i, kw in enumerate(kws)
    ]
    daily = rollups.daily_series(rollups.hourly_totals(readings_frame(spark, rows)))
    return series.series_params(series.period_changes(daily))


def test_case_d_changes_and_fit(spark):
    rows = [
        {"ts": dt.datetime(2024, 1, 1 + i, 12, 0), "active_kw": kw} for i, kw in enumerate(CASE_D_KW)
    ]
    daily = rollups.daily_series(rollups.hourly_totals(readings_frame(spark, rows)))
    changes = series.period_changes(daily).orderBy("period").collect()
    assert [c.energy_wh for c in changes] == pytest.approx([1000, 2000, 1000, 1500])
    assert changes[0].change is None
    assert [c.change for c in changes[1:]] == pytest.approx([-1.0, 0.5, -0.5])
    [p] = _daily_params(spark, CASE_D_KW).collect()
    assert p.n_periods == 4 and p.drift == pytest.approx(-0.25)
    assert p.volatility == pytest.approx(math.sqrt(1.1875 / 3))
    assert p.anchor_period == dt.date(2024, 1, 4) and p.anchor_wh == pytest.approx(1500)


def test_case_d_next_day_and_horizon(spark):
    params = _daily_params(spark, CASE_D_KW)
    half = constant_draw(0.5)
    [nd] = forecast.forecast_next_day(params, draw=half).collect()
    assert nd.forecast_kwh == pytest.approx(1.596865, abs=1e-6)
    assert nd.forecast_date == dt.date(2024, 1, 5)
    steps = forecast.step_parameters(params).orderBy("step").collect()
    assert [s.step_drift for s in steps[:3]] == pytest.approx([-0.2, -0.166667, -0.142857], abs=1e-6)
    assert [s.step_volatility for s in steps[:3]] == pytest.approx([0.569795, 0.524581, 0.488660], abs=1e-6)
    start = forecast.one_step_forecast_kwh(["meter_id"], 999, 11, half, "day")
    horizon = forecast.forecast_horizon(params.withColumn("start_kwh", start), draw=constant_paths(0.5)).collect()
    assert len(horizon) == 364
    by_day = {}
    for r in horizon:
        by_day.setdefault(r.day, set()).add(round(r.forecast_kwh, 6))
    assert [by_day[d] for d in range(7)] == [{v} for v in CASE_D_HORIZON]
    dates = sorted(r.forecast_date for r in horizon)
    assert dates[0] == dt.date(2024, 1, 5) and dates[-1] == dt.date(2025, 1, 2)
    assert len(set(dates)) == 364


def test_case_e_peak_load(spark):
    pts = [
        (dt.datetime(2023, 11, 1, 7, 0), 60.0),
        (dt.datetime(2023, 12, 1, 10, 59), 120.0),
        (dt.datetime(2024, 1, 1, 8, 0), 60.0),
        (dt.datetime(2024, 2, 1, 8, 0), 90.0),
        (dt.datetime(2024, 2, 1, 6, 59), 999.0),
        (dt.datetime(2024, 2, 1, 11, 0), 999.0),
        (dt.datetime(2023, 11, 4, 9, 0), 60.0),
        (dt.datetime(2023, 12, 3, 9, 0), 60.0),
    ]
    totals = rollups.hourly_totals(readings_frame(spark, [{"ts": t, "active_kw": kw} for t, kw in pts]))
    peak = rollups.peak_series(totals)
    keys = ["meter_id", "day_type"]
    half = constant_draw(0.5)
    month_first = series.series_params(series.period_changes(peak, keys), keys, anchor=series.MONTH_FIRST)
    got = {r.day_type: r for r in forecast.forecast_peak_load(month_first, draw=half).collect()}
    assert got["weekday"].anchor_period == dt.date(2023, 12, 1)
    assert got["weekday"].forecast_kwh == pytest.approx(2.129153, abs=1e-6)
    assert got["weekend"].forecast_kwh == pytest.approx(1.0)
    latest = series.series_params(series.period_changes(peak, keys), keys, anchor=series.LATEST)
    got = {r.day_type: r for r in forecast.forecast_peak_load(latest, draw=half).collect()}
    assert got["weekday"].anchor_period == dt.date(2024, 2, 1)
    assert got["weekday"].forecast_kwh == pytest.approx(1.596865, abs=1e-6)


@pytest.mark.parametrize(
    "kws,drift,vol,next_day",
    [
        ([60.0], None, None, None),
        ([60.0, 0.0, 60.0], None, None, None),
        ([60.0, 0.0], 0.5, 0.5, 0.0),
        ([60.0, 60.0, 60.0], 0.0, 0.0, 1.0),
    ],
)
def test_case_g_degenerate_series(spark, kws, drift, vol, next_day):
    params = _daily_params(spark, kws)
    [p] = params.collect()
    assert p.drift == (None if drift is None else pytest.approx(drift))
    assert p.volatility == (None if vol is None else pytest.approx(vol))
    [nd] = forecast.forecast_next_day(params, seed=7).collect()
    assert nd.forecast_kwh == (None if next_day is None else pytest.approx(next_day))
    horizon = forecast_jobs.horizon_from_params(params).collect()
    assert len(horizon) == 364
    values = [r.forecast_kwh for r in horizon]
    if next_day is None:
        assert set(values) == {None}
    else:
        assert values == pytest.approx([next_day] * 364)


def test_no_series_gives_no_rows(spark):
    empty = readings_frame(spark, []).limit(0)
    params = series.series_params(series.period_changes(rollups.daily_series(rollups.hourly_totals(empty))))
    assert forecast.forecast_next_day(params).count() == 0


def test_rank_eleven_counts_the_spare_zero(spark):
    # With draws that make every path value positive, day 0 reports the 10th smallest real
    # path, because the spare 0.0 takes the smallest place.
    params = _daily_params(spark, [60.0, 60.0, 61.0, 60.0, 62.0])
    start = forecast.one_step_forecast_kwh(["meter_id"], 999, 11, constant_draw(0.5), "day")
    [row] = (
        forecast.forecast_horizon(params.withColumn("start_kwh", start), weeks=1, n_paths=999)
        .filter(F.col("day") == 0)
        .collect()
    )
    assert row.forecast_kwh > 0


def test_real_draws_stay_in_bounds(spark, data_dirs):
    d = data_dirs["sf0.01"]
    params = {r.meter_id: r for r in forecast_jobs.daily_params(spark, d).collect()}
    for r in forecast_jobs.forecast_next_day(spark, d).collect():
        p = params[r.meter_id]
        if p.drift is None:
            assert r.forecast_kwh is None
            continue
        if p.volatility == 0 or p.anchor_wh == 0:
            assert r.forecast_kwh == pytest.approx(p.anchor_wh * (1 + p.drift) / 1000)
            continue
        u = (r.forecast_kwh * 1000 / p.anchor_wh - 1 - p.drift) / p.volatility
        assert 0.0008 * (1 - 1e-6) <= u <= 0.043 * (1 + 1e-6)


def test_horizon_bounds_and_start(spark, data_dirs):
    d = data_dirs["sf0.001"]
    params = forecast_jobs.daily_params(spark, d)
    next_day = {r.meter_id: r.forecast_kwh for r in forecast.forecast_next_day(params).collect()}
    steps = {}
    for s in forecast.step_parameters(params).collect():
        steps.setdefault(s.meter_id, {})[s.step] = (s.step_drift, s.step_volatility)
    for r in forecast_jobs.forecast_horizon(spark, d).collect():
        p0 = next_day[r.meter_id]
        if p0 is None:
            assert r.forecast_kwh is None
            continue
        st = steps[r.meter_id]
        if p0 < 0 or any(1 + st[t][0] * t <= 0 for t in range(1, 9)):
            continue
        lo = hi = p0
        for t in range(1, r.day + 3):
            m, s = st[t]
            lo *= 1 + m * t
            hi *= 1 + m * t + s * math.sqrt(t)
        assert lo * (1 - 1e-6) - 1e-12 <= r.forecast_kwh <= hi * (1 + 1e-6) + 1e-12


def test_horizon_equals_paths_followed_one_by_one(spark):
    params = _daily_params(spark, CASE_D_KW).withColumn("start_kwh", F.lit(2.0))
    steps = {s.step: (s.step_drift, s.step_volatility) for s in forecast.step_parameters(params).collect()}
    number = params.select(F.xxhash64(F.lit("horizon"), "meter_id")).first()[0]
    draws = hashed_paths(5)(number, (3, 40, 8))
    expected = {}
    for week in range(3):
        values = {day: [0.0] for day in range(7)}
        for path in range(40):
            kwh = 2.0
            for t in range(1, 9):
                m, s = steps[t]
                kwh *= 1 + m * t + s * draws[week, path, t - 1] * math.sqrt(t)
                if t > 1:
                    values[t - 2].append(kwh)
        expected |= {(week, day): sorted(v)[3] for day, v in values.items()}
    got = forecast.forecast_horizon(params, weeks=3, n_paths=40, rank=4, seed=5).collect()
    assert {(r.week, r.day): r.forecast_kwh for r in got} == pytest.approx(expected)


def test_path_draws_are_even_and_differ_between_series_and_seeds():
    draws = hashed_paths(1)(7, (100, 1000))
    assert draws.min() >= 0 and draws.max() < 1 and len(set(draws.ravel())) == draws.size
    shares = [((draws >= k / 10) & (draws < (k + 1) / 10)).mean() for k in range(10)]
    assert shares == pytest.approx([0.1] * 10, abs=0.01)
    for other in (hashed_paths(2)(7, (100, 1000)), hashed_paths(1)(8, (100, 1000))):
        assert abs(((draws - 0.5) * (other - 0.5)).mean() * 12) < 0.02


def test_forecasts_repeat_and_ignore_other_meters(spark):
    a = _daily_params(spark, CASE_D_KW, meter="A")
    b = _daily_params(spark, [70.0, 50.0, 65.0, 80.0], meter="B")
    alone = forecast.forecast_next_day(a).collect()
    together = [r for r in forecast.forecast_next_day(a.unionByName(b)).collect() if r.meter_id == "A"]
    assert alone == together
    assert forecast.forecast_next_day(a).collect() == alone
    assert forecast.forecast_next_day(a, seed=43).collect() != alone


def _fit(values):
    """Drift and volatility of a series by their definition."""
    changes = [(a - b) / a for a, b in zip(values, values[1:])]
    drift = sum(changes) / len(values)
    return drift, math.sqrt(sum((c - drift) ** 2 for c in changes) / len(changes))


def test_fleet_forecast_fits_the_daily_total_of_all_meters(spark, data_dirs):
    days = {}
    for r in rollup_jobs.daily_series(spark, data_dirs["sf0.001"]).collect():
        days.setdefault(r.period, []).append(r.energy_wh)
    totals = [math.fsum(days[d]) for d in sorted(days)]
    (row,) = forecast_jobs.fleet_next_day(spark, data_dirs["sf0.001"]).collect()
    drift, volatility = _fit(totals)
    assert (row.n_periods, row.anchor_period) == (len(totals), max(days))
    assert (row.drift, row.volatility) == (pytest.approx(drift), pytest.approx(volatility))
    low, high = (totals[-1] * (1 + drift + volatility * u) / 1000 for u in (0, 0.05))
    assert low <= row.forecast_kwh <= high


def test_all_channel_forecasts_fit_each_meter_and_read_each_table_once(spark, data_dirs):
    got = feed_jobs.forecast_next_day_all_channels(spark, data_dirs["sf0.001"])
    assert got._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
    daily = {}
    readings = feed_jobs.all_readings(spark, data_dirs["sf0.001"])
    totals = readings.groupBy("meter_id", "channel", F.to_date("ts").alias("d")).agg(F.sum("active_kw").alias("kw"))
    for r in totals.collect():
        daily.setdefault((r.meter_id, r.channel), {})[r.d] = r.kw * 1000 / 60
    rows = {(r.meter_id, r.channel): r for r in got.collect()}
    assert rows.keys() == daily.keys()
    for key, days in daily.items():
        values = [days[d] for d in sorted(days)]
        assert rows[key].forecast_date == max(days) + dt.timedelta(days=1)
        if len(values) < 2 or 0 in values[:-1]:
            assert rows[key].forecast_kwh is None
            continue
        drift, volatility = _fit(values)
        low, high = (values[-1] * (1 + drift + volatility * u) / 1000 for u in (0, 0.05))
        assert low - 1e-9 <= rows[key].forecast_kwh <= high + 1e-9
