"""Series statistics and forecast jobs over the export readings of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import forecast, rollups, series
from meterlytics.plans import common, sql_common
from meterlytics.session import fresh_work_dir
from meterlytics.sources import text_results


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_series_from_readings(common.readings(spark, data_dir))


def _peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.peak_series_from_readings(common.readings(spark, data_dir))


def daily_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift, volatility and latest-day anchor of each meter's daily series."""
    return series.series_params(series.period_changes(_daily(spark, data_dir)))


def period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's relative change from the meter's previous day with data."""
    return series.period_changes(_daily(spark, data_dir))


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily drift."""
    return daily_params(spark, data_dir).select("meter_id", "n_periods", "drift")


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily volatility about its drift."""
    return daily_params(spark, data_dir).select("meter_id", "n_periods", "drift", "volatility")


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's latest day with data and that day's energy."""
    return series.latest_day(_daily(spark, data_dir))


def anchor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each peak series' anchor month: greatest month number first, then year."""
    return series.anchor_month(_peak(spark, data_dir))


def peak_params_with(spark: SparkSession, data_dir: str, anchor: str) -> DataFrame:
    keys = ["meter_id", "day_type"]
    return series.series_params(series.period_changes(_peak(spark, data_dir), keys), keys, anchor=anchor)


def peak_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift, volatility and month-first anchor of each monthly peak series."""
    return peak_params_with(spark, data_dir, series.MONTH_FIRST)


def step_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's drift and volatility at horizon steps 1-8."""
    return forecast.step_parameters(daily_params(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 364 dates after each meter's latest day."""
    return forecast.forecast_calendar(latest_day(spark, data_dir))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's kWh per meter, the 11th smallest of 999 scenarios."""
    return forecast.forecast_next_day(daily_params(spark, data_dir))


def forecast_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's peak-window kWh per meter and day type, month-first anchor."""
    return forecast.forecast_peak_load(peak_params(spark, data_dir))


def forecast_peak_load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's peak-window kWh per meter and day type, anchored on the latest month."""
    return forecast.forecast_peak_load(peak_params_with(spark, data_dir, series.LATEST))


def horizon_from_params(params: DataFrame) -> DataFrame:
    """52-week horizon whose paths start from exactly the next-day value of the same plan."""
    start = forecast.one_step_forecast_kwh(
        ["meter_id"], forecast.NEXT_DAY_DRAWS, forecast.REPORTED_RANK,
        forecast.hashed_uniform(forecast.DEFAULT_SEED), "day",
    )
    return forecast.forecast_horizon(params.withColumn("start_kwh", start))


def written_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52-week horizon written as text lines in a fresh work folder, read back with line positions."""
    out_dir = os.path.join(fresh_work_dir(spark, "horizon"), "horizon")
    text_results.write_horizon(horizon_from_params(daily_params(spark, data_dir)), out_dir)
    return text_results.read_horizon(spark, out_dir)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh for each of the 364 days after each meter's latest day, written as text and read back."""
    return written_horizon(spark, data_dir).select("meter_id", "week", "day", "forecast_date", "forecast_kwh")


def fleet_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's kWh for the whole fleet of export meters, its daily total taken as one series.

    The fleet series has one row per date, so its window and aggregate are bounded by the
    number of days, not by the number of readings or meters.
    """
    fleet = (
        _daily(spark, data_dir)
        .groupBy("period")
        .agg(F.sum("energy_wh").alias("energy_wh"))
        .withColumn("fleet", F.lit("fleet"))
    )
    params = series.series_params(series.period_changes(fleet, ["fleet"]), ["fleet"])
    fitted = ["n_periods", "drift", "volatility", "anchor_period", "anchor_wh"]
    return forecast.forecast_next_day(params, keys=["fleet"], carried=fitted).drop("fleet")


def fleet_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meters' 52-week forecasts added up per calendar date."""
    horizon = horizon_from_params(daily_params(spark, data_dir)).filter(F.col("forecast_kwh").isNotNull())
    return horizon.groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("n_meters"), F.sum("forecast_kwh").alias("total_kwh")
    )


_DAILY = "WITH " + sql_common.READINGS + """,
daily AS (
  SELECT meter_id, CAST(ts AS DATE) AS period, sum(active_kw) * 1000 / 60 AS energy_wh FROM readings GROUP BY 1, 2
),
changes AS (
  SELECT *, lag(energy_wh) OVER (PARTITION BY meter_id ORDER BY period) AS prev_wh FROM daily
),
changes2 AS (
  SELECT *, CASE WHEN prev_wh IS NULL OR prev_wh = 0 THEN NULL ELSE (prev_wh - energy_wh) / prev_wh END AS change
  FROM changes
),
drifts AS (
  SELECT meter_id, count(*) AS n_periods,
         CASE WHEN count(*) >= 2 AND count(change) = count(*) - 1 THEN sum(change) / count(*) END AS drift
  FROM changes2 GROUP BY 1
),
vols AS (
  SELECT d.meter_id, d.n_periods, d.drift,
         CASE WHEN d.drift IS NOT NULL THEN sqrt(sum((c.change - d.drift) ^ 2) / (d.n_periods - 1)) END AS volatility
  FROM drifts d JOIN changes2 c USING (meter_id) GROUP BY 1, 2, 3
)
"""

PERIOD_CHANGES_SQL = _DAILY + "SELECT meter_id, period, energy_wh, prev_wh, change FROM changes2"

SERIES_DRIFT_SQL = _DAILY + "SELECT meter_id, n_periods, drift FROM drifts"

SERIES_VOLATILITY_SQL = _DAILY + "SELECT meter_id, n_periods, drift, volatility FROM vols"

LATEST_DAY_SQL = _DAILY + """
SELECT meter_id, max(period) AS anchor_period, arg_max(energy_wh, period) AS anchor_wh FROM daily GROUP BY 1
"""

STEP_PARAMETERS_SQL = _DAILY + """,
steps AS (
  SELECT v.meter_id, v.n_periods, v.drift, v.volatility, t.step,
         v.drift * v.n_periods / (v.n_periods + t.step) AS step_drift
  FROM vols v, (SELECT CAST(range AS INTEGER) AS step FROM range(1, 9)) t
)
SELECT meter_id, step, step_drift,
       sqrt((volatility ^ 2 * n_periods
             + sum(step_drift ^ 2) OVER (PARTITION BY meter_id ORDER BY step ROWS UNBOUNDED PRECEDING))
            / (n_periods + step)) AS step_volatility
FROM steps
"""

FORECAST_CALENDAR_SQL = _DAILY + """
SELECT meter_id, CAST(w.range AS INTEGER) AS week, CAST(d.range AS INTEGER) AS day,
       CAST(max_period + INTERVAL 1 DAY * (7 * w.range + d.range + 1) AS DATE) AS forecast_date
FROM (SELECT meter_id, max(period) AS max_period FROM daily GROUP BY 1) a, range(0, 52) w, range(0, 7) d
"""

_PEAK = "WITH " + sql_common.HOURLY + """,
peak AS (
  SELECT meter_id, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         CAST(date_trunc('month', date) AS DATE) AS period, sum(energy_wh) AS energy_wh
  FROM hourly WHERE hour BETWEEN 7 AND 10 GROUP BY 1, 2, 3
),
pchanges AS (
  SELECT *, lag(energy_wh) OVER (PARTITION BY meter_id, day_type ORDER BY period) AS prev_wh FROM peak
),
pchanges2 AS (
  SELECT *, CASE WHEN prev_wh IS NULL OR prev_wh = 0 THEN NULL ELSE (prev_wh - energy_wh) / prev_wh END AS change
  FROM pchanges
),
pdrift AS (
  SELECT meter_id, day_type, count(*) AS n_periods,
         CASE WHEN count(*) >= 2 AND count(change) = count(*) - 1 THEN sum(change) / count(*) END AS drift,
         arg_max(period, month(period) * 100000 + year(period)) AS anchor_period,
         arg_max(energy_wh, month(period) * 100000 + year(period)) AS anchor_wh
  FROM pchanges2 GROUP BY 1, 2
)
"""

ANCHOR_MONTH_SQL = _PEAK + "SELECT meter_id, day_type, anchor_period, anchor_wh FROM pdrift"

PEAK_PARAMS_SQL = _PEAK + """
SELECT d.meter_id, d.day_type, d.n_periods, d.drift,
       CASE WHEN d.drift IS NOT NULL THEN sqrt(sum((c.change - d.drift) ^ 2) / (d.n_periods - 1)) END AS volatility,
       d.anchor_period, d.anchor_wh
FROM pdrift d JOIN pchanges2 c USING (meter_id, day_type) GROUP BY 1, 2, 3, 4, 6, 7
"""
