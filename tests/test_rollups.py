"""Rollups, tariff pricing and outage loss on hand-checkable inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from meterlytics.operators import cleaning, features, revenue, rollups
from tests.builders import lines_frame, readings_frame
from tests.test_ingest import CASE_A

HOURLY_COSTS = [4, 4, 4, 4, 4, 6, 6, 12, 12, 12, 4, 4, 4, 4, 4, 4, 6, 6, 6, 6, 10, 10, 6, 6]


def test_case_b_hourly_row(spark):
    totals = rollups.priced(rollups.hourly_totals(cleaning.ingest_readings(lines_frame(spark, CASE_A))))
    [h] = rollups.rollup_hourly(totals).collect()
    assert (h.n_readings, h.active_kw_sum, h.metered_wh) == (3, 9.0, 45.0)
    assert h.energy_wh == pytest.approx(150.0)
    assert h.voltage_v == pytest.approx(240.0)
    [p] = rollups.price_hours(totals).collect()
    assert p.rate == 12.0 and p.cost == pytest.approx(0.54)


def test_case_b_means_weight_by_readings(spark):
    lines = CASE_A + ["01/02/2024;08:00:00;0;0;200;0;0;0;0"]
    totals = rollups.priced(rollups.hourly_totals(cleaning.ingest_readings(lines_frame(spark, lines))))
    [d] = rollups.rollup_daily(totals).collect()
    [m] = rollups.rollup_monthly(totals).collect()
    assert d.voltage_v == pytest.approx(230.0) and m.voltage_v == pytest.approx(230.0)
    assert (m.year, m.month, m.n_readings) == (2024, 2, 4)


def _case_c(spark, extra=()):
    rows = [{"ts": dt.datetime(2024, 1, 1, h, 0), "sub1_wh": 1000.0} for h in range(24)]
    rows += [{"ts": t, "sub1_wh": 1000.0} for t in extra]
    return rollups.priced(rollups.hourly_totals(readings_frame(spark, rows)))


def test_case_c_tariff(spark):
    priced = rollups.price_hours(_case_c(spark)).orderBy("hour").collect()
    assert [p.cost for p in priced] == pytest.approx(HOURLY_COSTS)
    assert sum(p.cost for p in priced) == pytest.approx(148.0)


def test_case_c_outage_loss(spark):
    [loss] = revenue.outage_revenue_loss(_case_c(spark, [dt.datetime(2024, 1, 3, 0, 0)])).collect()
    assert (loss.n_days, loss.total_revenue, loss.loss_per_day) == (2, pytest.approx(152.0), pytest.approx(76.0))


def test_totals_agree_across_grains(spark, data_dirs):
    from meterlytics.plans import common

    totals = common.priced_totals(spark, data_dirs["sf0.001"])
    sums = {}
    for name, df in {
        "hourly": rollups.price_hours(totals),
        "daily": rollups.rollup_daily(totals),
        "monthly": rollups.rollup_monthly(totals),
    }.items():
        row = df.agg({"energy_wh": "sum", "cost": "sum", "n_readings": "sum"}).first()
        sums[name] = tuple(row)
    assert sums["hourly"] == pytest.approx(sums["daily"])
    assert sums["hourly"] == pytest.approx(sums["monthly"])


def test_weekdays_and_weekends_partition_the_hours(spark, data_dirs):
    from meterlytics.plans import common

    hours = rollups.price_hours(common.priced_totals(spark, data_dirs["sf0.001"]))
    keys = ["meter_id", "date", "hour"]
    both = features.weekdays(hours).unionByName(features.weekends(hours)).select(*keys)
    assert both.count() == hours.count()
    assert both.exceptAll(hours.select(*keys)).count() == 0
    assert hours.select(*keys).exceptAll(both).count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dirs):
    from meterlytics.plans import common

    readings = common.readings(spark, data_dirs["sf0.001"])
    a = rollups.rollup_hourly(rollups.hourly_totals(readings)).collect()
    b = rollups.rollup_hourly(rollups.hourly_totals(readings.repartition(3, "ts"))).collect()
    key = lambda r: (r.meter_id, r.date, r.hour)
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert key(x) == key(y) and x.n_readings == y.n_readings
        assert x.energy_wh == pytest.approx(y.energy_wh) and x.voltage_v == pytest.approx(y.voltage_v)
