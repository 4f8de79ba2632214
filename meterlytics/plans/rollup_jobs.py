"""Rollup, pricing and revenue jobs over the export readings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import features, revenue, rollups
from meterlytics.plans import common, sql_common

HOURLY_COLUMNS = ["meter_id", "date", "hour", *rollups.ROLLUP_MEASURES]


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter, date and hour with sums and reading-weighted means."""
    return rollups.rollup_hourly(common.hourly_totals(spark, data_dir))


def price_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter-hour priced under the default time-of-use tariff."""
    return rollups.price_hours(common.priced_totals(spark, data_dir))


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter and date, with the day's tariff cost."""
    return rollups.rollup_daily(common.priced_totals(spark, data_dir))


def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter and calendar month, with the month's tariff cost."""
    return rollups.rollup_monthly(common.priced_totals(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's daily whole-house energy series."""
    return rollups.daily_series_from_readings(common.readings(spark, data_dir))


def peak_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's monthly peak-window energy, weekday and weekend series."""
    return rollups.peak_series_from_readings(common.readings(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced meter-hours inside the peak window, hours 7-10."""
    return features.peak_hours(price_hours(spark, data_dir))


def weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced meter-hours on Saturdays and Sundays."""
    return features.weekends(price_hours(spark, data_dir))


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced meter-hours on Mondays to Fridays."""
    return features.weekdays(price_hours(spark, data_dir))


def outage_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: total tariff revenue / days with data."""
    return revenue.outage_revenue_loss(common.priced_totals(spark, data_dir))


def revenue_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per meter split by rate band."""
    return revenue.revenue_by_band(price_hours(spark, data_dir))


def unmetered_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day, the whole-house energy the sub-meters do not see."""
    daily = rollup_daily(spark, data_dir)
    return daily.select(
        "meter_id",
        "date",
        "energy_wh",
        "metered_wh",
        (F.col("energy_wh") - F.col("metered_wh")).alias("unmetered_wh"),
        F.try_divide(F.col("metered_wh"), F.col("energy_wh")).alias("metered_share"),
    )


def day_type_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average energy and cost per hour of day, weekdays and weekends apart."""
    return revenue.day_type_hourly_profile(price_hours(spark, data_dir))


def top_meters_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k meters with the most energy in each calendar month."""
    return revenue.top_meters(rollup_monthly(spark, data_dir), k)


def peak_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's monthly share of energy used in the peak window."""
    totals = common.hourly_totals(spark, data_dir)
    peak = F.col("hour").between(7, 10)
    agg = totals.groupBy(
        "meter_id", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(
        F.sum("active_kw_sum").alias("_all"),
        F.sum(F.when(peak, F.col("active_kw_sum")).otherwise(F.lit(0.0))).alias("_peak"),
    )
    return agg.select(
        "meter_id",
        "year",
        "month",
        rollups.energy_wh(F.col("_all")).alias("energy_wh"),
        rollups.energy_wh(F.col("_peak")).alias("peak_wh"),
        F.try_divide(rollups.energy_wh(F.col("_peak")), rollups.energy_wh(F.col("_all"))).alias("peak_share"),
    )


def approx_hourly_energy_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile hourly energy per meter, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per meter that merges map-side, so a
    meter with a huge number of hours costs no more memory than any other.  Its rank error
    is at most n / accuracy.
    """
    hourly = rollup_hourly(spark, data_dir)
    q = F.percentile_approx("energy_wh", [0.5, 0.9, 0.99], accuracy)
    return hourly.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_hours"), q.alias("_q")).select(
        "meter_id",
        "n_hours",
        F.col("_q")[0].alias("p50_wh"),
        F.col("_q")[1].alias("p90_wh"),
        F.col("_q")[2].alias("p99_wh"),
    )


_W = "WITH " + sql_common.HOURLY

ROLLUP_HOURLY_SQL = _W + """
SELECT meter_id, date, hour, n_readings, active_kw_sum, reactive_kvar_sum, voltage_v, intensity_a,
       sub1_wh, sub2_wh, sub3_wh, energy_wh, metered_wh FROM hourly
"""

PRICE_HOURS_SQL = _W + """
SELECT meter_id, date, hour, n_readings, energy_wh, metered_wh, rate, cost FROM priced_hours
"""

ROLLUP_DAILY_SQL = _W + """
SELECT r.meter_id, r.date, r.n_readings, r.active_kw_sum, r.reactive_kvar_sum, r.voltage_v, r.intensity_a,
       r.sub1_wh, r.sub2_wh, r.sub3_wh, r.energy_wh, r.metered_wh, c.cost
FROM (
  SELECT meter_id, CAST(ts AS DATE) AS date, count(*) AS n_readings,
         sum(active_kw) AS active_kw_sum, sum(reactive_kvar) AS reactive_kvar_sum,
         avg(voltage_v) AS voltage_v, avg(intensity_a) AS intensity_a,
         sum(sub1_wh) AS sub1_wh, sum(sub2_wh) AS sub2_wh, sum(sub3_wh) AS sub3_wh,
         sum(active_kw) * 1000 / 60 AS energy_wh, sum(sub1_wh) + sum(sub2_wh) + sum(sub3_wh) AS metered_wh
  FROM readings GROUP BY 1, 2) r
JOIN (SELECT meter_id, date, sum(cost) AS cost FROM priced_hours GROUP BY 1, 2) c USING (meter_id, date)
"""

ROLLUP_MONTHLY_SQL = _W + """
SELECT r.meter_id, r.year, r.month, r.n_readings, r.active_kw_sum, r.reactive_kvar_sum, r.voltage_v,
       r.intensity_a, r.sub1_wh, r.sub2_wh, r.sub3_wh, r.energy_wh, r.metered_wh, c.cost
FROM (
  SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_readings,
         sum(active_kw) AS active_kw_sum, sum(reactive_kvar) AS reactive_kvar_sum,
         avg(voltage_v) AS voltage_v, avg(intensity_a) AS intensity_a,
         sum(sub1_wh) AS sub1_wh, sum(sub2_wh) AS sub2_wh, sum(sub3_wh) AS sub3_wh,
         sum(active_kw) * 1000 / 60 AS energy_wh, sum(sub1_wh) + sum(sub2_wh) + sum(sub3_wh) AS metered_wh
  FROM readings GROUP BY 1, 2, 3) r
JOIN (SELECT meter_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             sum(cost) AS cost FROM priced_hours GROUP BY 1, 2, 3) c USING (meter_id, year, month)
"""

DAILY_SERIES_SQL = _W + """
SELECT meter_id, CAST(ts AS DATE) AS period, sum(active_kw) * 1000 / 60 AS energy_wh FROM readings GROUP BY 1, 2
"""

PEAK_SERIES_SQL = _W + """
SELECT meter_id, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(date_trunc('month', date) AS DATE) AS period, sum(energy_wh) AS energy_wh
FROM hourly WHERE hour BETWEEN 7 AND 10 GROUP BY 1, 2, 3
"""

PEAK_HOURS_SQL = _W + """
SELECT meter_id, date, hour, n_readings, energy_wh, metered_wh, rate, cost FROM priced_hours
WHERE hour BETWEEN 7 AND 10
"""

WEEKENDS_SQL = _W + """
SELECT meter_id, date, hour, n_readings, energy_wh, metered_wh, rate, cost FROM priced_hours
WHERE dayofweek(date) IN (0, 6)
"""

WEEKDAYS_SQL = _W + """
SELECT meter_id, date, hour, n_readings, energy_wh, metered_wh, rate, cost FROM priced_hours
WHERE dayofweek(date) NOT IN (0, 6)
"""

OUTAGE_REVENUE_LOSS_SQL = _W + """
SELECT meter_id, count(DISTINCT date) AS n_days, sum(cost) AS total_revenue,
       sum(cost) / count(DISTINCT date) AS loss_per_day
FROM priced_hours GROUP BY 1
"""

REVENUE_BY_BAND_SQL = _W + """
SELECT meter_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, rate,
       count(*) AS n_hours, sum(metered_wh) AS metered_wh, sum(cost) AS cost
FROM priced_hours GROUP BY 1, 2, 3, 4
"""

UNMETERED_ENERGY_SQL = _W + """
SELECT meter_id, CAST(ts AS DATE) AS date, sum(active_kw) * 1000 / 60 AS energy_wh,
       sum(sub1_wh + sub2_wh + sub3_wh) AS metered_wh,
       sum(active_kw) * 1000 / 60 - sum(sub1_wh + sub2_wh + sub3_wh) AS unmetered_wh,
       CASE WHEN sum(active_kw) = 0 THEN NULL
            ELSE sum(sub1_wh + sub2_wh + sub3_wh) / (sum(active_kw) * 1000 / 60) END AS metered_share
FROM readings GROUP BY 1, 2
"""

DAY_TYPE_HOURLY_PROFILE_SQL = _W + """
SELECT meter_id, CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, hour,
       count(*) AS n_days, sum(energy_wh) / count(*) AS mean_energy_wh, sum(cost) / count(*) AS mean_cost
FROM priced_hours GROUP BY 1, 2, 3
"""

TOP_METERS_BY_MONTH_SQL = _W + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, meter_id, energy_wh FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY energy_wh DESC, meter_id ASC) AS rank
  FROM (SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
               sum(active_kw) * 1000 / 60 AS energy_wh FROM readings GROUP BY 1, 2, 3)
) WHERE rank <= 10
"""

PEAK_LOAD_SHARE_SQL = _W + """
SELECT meter_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(energy_wh) AS energy_wh,
       coalesce(sum(energy_wh) FILTER (WHERE hour BETWEEN 7 AND 10), 0) AS peak_wh,
       CASE WHEN sum(energy_wh) = 0 THEN NULL
            ELSE coalesce(sum(energy_wh) FILTER (WHERE hour BETWEEN 7 AND 10), 0) / sum(energy_wh) END AS peak_share
FROM hourly GROUP BY 1, 2, 3
"""
