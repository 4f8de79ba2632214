"""Billing, load and backtest jobs over the readings of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import backtest, billing, load, quality, revenue, rollups, series
from meterlytics.plans import common, feed_jobs, sql_common
from meterlytics.session import fresh_work_dir
from meterlytics.sources import tables
from meterlytics.sources.tables import written


def run_monthly_bills(readings: DataFrame, contracts: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/bills``, and contracts with unusable rates to ``out_dir/quarantine``; return the bills."""
    unusable = contracts.filter(~billing.has_usable_rates())
    unusable.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return written(billing.monthly_bills(readings, contracts), os.path.join(out_dir, "bills"))


def monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill every meter of either channel monthly under the contract in force on each date."""
    contracts = tables.read_table(spark, data_dir, "meter_tariffs")
    return run_monthly_bills(feed_jobs.all_readings(spark, data_dir), contracts, fresh_work_dir(spark, "bills"))


def peak_hours_by_tariff_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy and cost of the dearest tariff band beside the peak window."""
    return billing.peak_hours_by_tariff_band(rollups.price_hours(common.priced_totals(spark, data_dir)))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's hour of highest fleet demand and every meter's share in it."""
    hours = load.meter_hours(feed_jobs.all_readings(spark, data_dir))
    return load.coincident_peak(written(hours, os.path.join(fresh_work_dir(spark, "peak"), "hours")))


def complete_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unbroken hourly energy series for every meter, missed hours estimated."""
    return load.complete_hours(load.meter_hours(feed_jobs.all_readings(spark, data_dir)))


def meter_day_outage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a meter's day was an outage throughout, beside its mean daily revenue."""
    days = quality.daily_outages(tables.meter_lines(spark, data_dir))
    loss = revenue.outage_revenue_loss(common.priced_totals(spark, data_dir))
    return days.join(loss.select("meter_id", F.col("loss_per_day").alias("mean_daily_revenue")), "meter_id", "left")


def run_forecast_backtest(daily: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/days`` and a summary per meter to ``out_dir/summary``; return the days."""
    days = written(backtest.forecast_backtest(series.period_changes(daily)), os.path.join(out_dir, "days"))
    backtest.backtest_summary(days).write.mode("errorifexists").parquet(os.path.join(out_dir, "summary"))
    return days


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecasts from each prefix of the daily series against the day that followed."""
    daily = rollups.daily_series_from_readings(common.readings(spark, data_dir))
    return run_forecast_backtest(daily, fresh_work_dir(spark, "backtest"))


PEAK_HOURS_BY_TARIFF_BAND_SQL = "WITH " + sql_common.HOURLY + """
SELECT meter_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(sum(energy_wh) FILTER (WHERE hour BETWEEN 7 AND 9), 0) AS band_wh,
       coalesce(sum(cost) FILTER (WHERE hour BETWEEN 7 AND 9), 0) AS band_cost,
       coalesce(sum(energy_wh) FILTER (WHERE hour BETWEEN 7 AND 10), 0) AS window_wh,
       coalesce(sum(cost) FILTER (WHERE hour BETWEEN 7 AND 10), 0) AS window_cost,
       coalesce(sum(energy_wh) FILTER (WHERE hour = 10), 0) AS gap_wh,
       coalesce(sum(cost) FILTER (WHERE hour = 10), 0) AS gap_cost
FROM priced_hours GROUP BY 1, 2, 3
"""

METER_DAY_OUTAGE_FLAGS_SQL = "WITH " + sql_common.HOURLY + """,
loss AS (SELECT meter_id, sum(cost) / count(DISTINCT date) AS per_day FROM priced_hours GROUP BY 1)
SELECT c.meter_id, CAST(c.line_ts AS DATE) AS date, bool_and(c.line_class = 'missing') AS whole_day_outage,
       any_value(l.per_day) AS mean_daily_revenue
FROM classified c LEFT JOIN loss l USING (meter_id)
WHERE c.line_ts IS NOT NULL AND c.line_class IN ('valid', 'missing')
GROUP BY 1, 2
"""

_METER_HOURS = "WITH " + sql_common.ALL_READINGS + """,
hours AS (
  SELECT meter_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
         count(*) AS n_readings, sum(active_kw) * 1000 / 60 AS energy_wh
  FROM all_readings GROUP BY 1, 2, 3
)
"""

COINCIDENT_PEAK_SQL = _METER_HOURS + """,
fleet AS (SELECT date, hour, sum(energy_wh) AS fleet_wh FROM hours GROUP BY 1, 2),
peaks AS (
  SELECT * FROM fleet
  QUALIFY row_number() OVER (PARTITION BY year(date), month(date) ORDER BY round(fleet_wh, 6) DESC, date, hour) = 1
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, meter_id, date AS peak_date,
       hour AS peak_hour, energy_wh, fleet_wh, energy_wh / nullif(fleet_wh, 0) AS share
FROM hours JOIN peaks USING (date, hour)
"""

COMPLETE_HOURLY_SERIES_SQL = _METER_HOURS + """,
spans AS (
  SELECT meter_id, min(date + to_hours(hour)) AS first_at, max(date + to_hours(hour)) AS last_at FROM hours GROUP BY 1
),
grid AS (SELECT meter_id, unnest(generate_series(first_at, last_at, INTERVAL 1 HOUR)) AS at FROM spans),
usual AS (
  SELECT meter_id, hour, isodow(date) >= 6 AS weekend, avg(energy_wh) AS wh FROM hours GROUP BY 1, 2, 3
),
overall AS (SELECT meter_id, avg(energy_wh) AS wh FROM hours GROUP BY 1)
SELECT g.meter_id, CAST(g.at AS DATE) AS date, CAST(hour(g.at) AS INTEGER) AS hour,
       coalesce(h.n_readings, 0) AS n_readings, h.n_readings IS NULL AS is_estimated,
       coalesce(h.energy_wh, u.wh, o.wh) AS energy_wh
FROM grid g
LEFT JOIN hours h ON h.meter_id = g.meter_id AND h.date = CAST(g.at AS DATE) AND h.hour = hour(g.at)
LEFT JOIN usual u ON u.meter_id = g.meter_id AND u.hour = hour(g.at) AND u.weekend = (isodow(g.at) >= 6)
LEFT JOIN overall o ON o.meter_id = g.meter_id
"""

MONTHLY_BILLS_SQL = "WITH " + sql_common.ALL_READINGS + """,
usable AS (
  SELECT * FROM meter_tariffs
  WHERE len(rates) = 24 AND len(list_filter(rates, lambda r: r IS NOT NULL AND isfinite(r))) = 24
),
days AS (SELECT DISTINCT meter_id, CAST(ts AS DATE) AS date FROM all_readings),
in_force AS (
  SELECT d.meter_id, d.date, u.rates,
         nullif(upper(regexp_replace(u.currency, '^\\s+|\\s+$', '', 'g')), '') AS currency
  FROM days d JOIN usable u ON u.meter_id = d.meter_id AND d.date >= u.valid_from
    AND (u.valid_to IS NULL OR d.date <= u.valid_to)
  QUALIFY row_number() OVER (PARTITION BY d.meter_id, d.date ORDER BY u.signed_at DESC, u.contract_id DESC) = 1
),
billed AS (
  SELECT r.meter_id, r.ts, f.currency, r.sub1_wh + r.sub2_wh + r.sub3_wh AS wh,
         coalesce(f.rates[hour(r.ts) + 1],
           CASE WHEN hour(r.ts) <= 4 OR hour(r.ts) BETWEEN 10 AND 15 THEN 4 WHEN hour(r.ts) BETWEEN 7 AND 9 THEN 12
                WHEN hour(r.ts) IN (20, 21) THEN 10 ELSE 6 END) AS rate
  FROM all_readings r LEFT JOIN in_force f ON f.meter_id = r.meter_id AND f.date = CAST(r.ts AS DATE)
)
SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, currency,
       count(*) AS n_readings, sum(wh) AS metered_wh, sum(wh * rate / 1000) AS cost
FROM billed GROUP BY 1, 2, 3, 4
"""
