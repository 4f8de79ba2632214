"""Feed and fleet-wide jobs: current feed readings, redeliveries, lateness, gaps, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.operators import feed as feed_ops
from meterlytics.operators import fleet, forecast, registry, revenue, rollups, series
from meterlytics.plans import common, sql_common
from meterlytics.schema import MEASURES
from meterlytics.sources import tables


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per feed meter and minute: the latest received version."""
    return feed_ops.latest_versions(tables.meter_feed(spark, data_dir))


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of both channels in one table."""
    return fleet.all_readings(common.readings(spark, data_dir), current_feed(spark, data_dir))


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed meter: messages, readings, identical repeats and revisions."""
    return feed_ops.redeliveries(tables.meter_feed(spark, data_dir))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed meter and day: message counts, late messages and delays."""
    return feed_ops.lateness_report(tables.meter_feed(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of whole minutes in which a feed meter sent nothing."""
    return feed_ops.gaps(current_feed(spark, data_dir))


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median and 99th percentile arrival delay per reading date, from a mergeable sketch."""
    rows = tables.meter_feed(spark, data_dir).select(
        F.col("ts").cast("date").alias("date"), feed_ops.delay_seconds().alias("delay_s")
    )
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q")).select(
        "date", "n_messages", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")
    )


def approx_reporting_meters_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Readings per day (exact) and distinct reporting meters per day (HyperLogLog++)."""
    rows = all_readings(spark, data_dir).select("meter_id", F.col("ts").cast("date").alias("date"))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("meter_id", rsd).alias("n_meters"),
    )


def fleet_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's energy per day across every meter and both channels."""
    days = fleet.meter_days(all_readings(spark, data_dir))
    return fleet.daily_demand(days, [])


def forecast_next_day_all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecast for every meter of either channel.

    A meter's channel goes through the fit as a key, so the readings are read once.
    """
    readings = all_readings(spark, data_dir)
    daily = readings.groupBy("meter_id", F.col("ts").cast("date").alias("period")).agg(
        rollups.energy_wh(F.sum("active_kw")).alias("energy_wh"), F.min("channel").alias("channel")
    )
    daily = daily.withColumn("channel", F.min("channel").over(Window.partitionBy("meter_id")))
    keys = ["meter_id", "channel"]
    params = series.series_params(series.period_changes(daily, keys), keys)
    return forecast.forecast_next_day(params, carried=["channel"])


def unregistered_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters that send exports or feed messages but are not in the registry."""
    lines = tables.meter_lines(spark, data_dir).groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"))
    pushed = tables.meter_feed(spark, data_dir).groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = lines.withColumn("channel", F.lit("file")).unionByName(pushed.withColumn("channel", F.lit("feed")))
    return registry.unregistered(counts, tables.meters(spark, data_dir)).select("meter_id", "channel", "n_rows")


def registry_mismatch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dated before installation or after removal, per registered meter."""
    per_day = all_readings(spark, data_dir).groupBy("meter_id", F.col("ts").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    reg = tables.meters(spark, data_dir).select("meter_id", "channel", "installed_on", "removed_on")
    joined = per_day.join(reg, "meter_id")
    before = F.when(F.col("date") < F.col("installed_on"), F.col("n")).otherwise(F.lit(0))
    after = F.when(F.col("removed_on").isNotNull() & (F.col("date") > F.col("removed_on")), F.col("n")).otherwise(F.lit(0))
    return (
        joined.groupBy("meter_id", "channel")
        .agg(F.sum(before).cast("long").alias("n_before_install"), F.sum(after).cast("long").alias("n_after_removal"))
        .filter((F.col("n_before_install") > 0) | (F.col("n_after_removal") > 0))
    )


def region_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per service region (registry region, trimmed and lower-cased)."""
    days = fleet.meter_days(all_readings(spark, data_dir))
    return fleet.daily_demand(registry.with_region(days, tables.meters(spark, data_dir)), ["region"]).select(
        "region", "date", "n_meters", "n_readings", "energy_wh", "metered_wh"
    )


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff revenue and energy per region and calendar month."""
    monthly = rollups.rollup_monthly(common.priced_totals(spark, data_dir))
    with_region = registry.with_region(monthly, tables.meters(spark, data_dir))
    return with_region.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("energy_wh").alias("energy_wh"),
        F.sum("metered_wh").alias("metered_wh"),
        F.sum("cost").alias("cost"),
    )


def regional_outage_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a one-day outage of a whole region loses: its meters' loss per day, summed."""
    loss = revenue.outage_revenue_loss(common.priced_totals(spark, data_dir))
    return registry.with_region(loss, tables.meters(spark, data_dir)).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("loss_per_day").alias("loss_per_day"),
        F.sum("total_revenue").alias("total_revenue"),
    )


_ALL = "WITH " + sql_common.ALL_READINGS + "," + sql_common.REGISTRY

ALL_READINGS_SQL = _ALL + """
SELECT meter_id, channel, ts, active_kw, reactive_kvar, voltage_v, intensity_a, sub1_wh, sub2_wh, sub3_wh
FROM all_readings
"""

FEED_REDELIVERIES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER w AS rn,
    (active_kw IS NOT DISTINCT FROM lag(active_kw) OVER w) AND (reactive_kvar IS NOT DISTINCT FROM lag(reactive_kvar) OVER w)
    AND (voltage_v IS NOT DISTINCT FROM lag(voltage_v) OVER w) AND (intensity_a IS NOT DISTINCT FROM lag(intensity_a) OVER w)
    AND (sub1_wh IS NOT DISTINCT FROM lag(sub1_wh) OVER w) AND (sub2_wh IS NOT DISTINCT FROM lag(sub2_wh) OVER w)
    AND (sub3_wh IS NOT DISTINCT FROM lag(sub3_wh) OVER w) AS same
  FROM meter_feed
  WINDOW w AS (PARTITION BY meter_id, ts ORDER BY received_at, reading_id)
)
SELECT meter_id, count(*) AS n_messages, count(DISTINCT ts) AS n_readings,
       count(*) FILTER (WHERE rn > 1 AND same) AS n_repeats,
       count(*) FILTER (WHERE rn > 1 AND NOT same) AS n_revisions
FROM ordered GROUP BY 1
"""

FEED_LATENESS_REPORT_SQL = """
SELECT meter_id, CAST(ts AS DATE) AS date, count(*) AS n_messages,
       count(*) FILTER (WHERE received_at > date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 2 HOUR) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       avg((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS mean_delay_s
FROM meter_feed GROUP BY 1, 2
"""

FEED_GAPS_SQL = "WITH " + sql_common.LATEST_FEED + """,
t AS (SELECT DISTINCT meter_id, ts FROM latest_feed),
p AS (SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS before, ts AS after FROM t)
SELECT meter_id, before + INTERVAL 1 MINUTE AS gap_start, after - INTERVAL 1 MINUTE AS gap_end,
       CAST(floor((epoch_us(after) - epoch_us(before) - 120000000) / 60000000) + 1 AS BIGINT) AS n_minutes
FROM p WHERE before IS NOT NULL AND epoch_us(after) - epoch_us(before) > 60000000
"""

FLEET_DAILY_DEMAND_SQL = _ALL + """
SELECT CAST(ts AS DATE) AS date, count(DISTINCT meter_id) AS n_meters, count(*) AS n_readings,
       sum(active_kw) * 1000 / 60 AS energy_wh, sum(sub1_wh + sub2_wh + sub3_wh) AS metered_wh
FROM all_readings GROUP BY 1
"""

UNREGISTERED_METERS_SQL = """
SELECT meter_id, 'file' AS channel, count(*) AS n_rows FROM meter_lines
WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY 1
UNION ALL
SELECT meter_id, 'feed' AS channel, count(*) AS n_rows FROM meter_feed
WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY 1
"""

REGISTRY_MISMATCH_READINGS_SQL = _ALL + """
SELECT * FROM (
  SELECT a.meter_id, m.channel,
         count(*) FILTER (WHERE CAST(a.ts AS DATE) < m.installed_on) AS n_before_install,
         count(*) FILTER (WHERE m.removed_on IS NOT NULL AND CAST(a.ts AS DATE) > m.removed_on) AS n_after_removal
  FROM all_readings a JOIN meters m USING (meter_id) GROUP BY 1, 2
) WHERE n_before_install > 0 OR n_after_removal > 0
"""

REGION_DAILY_DEMAND_SQL = _ALL + """
SELECT r.region, CAST(a.ts AS DATE) AS date, count(DISTINCT a.meter_id) AS n_meters, count(*) AS n_readings,
       sum(a.active_kw) * 1000 / 60 AS energy_wh, sum(a.sub1_wh + a.sub2_wh + a.sub3_wh) AS metered_wh
FROM all_readings a LEFT JOIN registry r USING (meter_id) GROUP BY 1, 2
"""

_PRICED_REG = "WITH " + sql_common.HOURLY + "," + sql_common.REGISTRY

REGION_MONTHLY_REVENUE_SQL = _PRICED_REG + """,
monthly AS (
  SELECT meter_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(energy_wh) AS energy_wh, sum(metered_wh) AS metered_wh, sum(cost) AS cost
  FROM priced_hours GROUP BY 1, 2, 3
)
SELECT r.region, m.year, m.month, count(*) AS n_meters, sum(m.energy_wh) AS energy_wh,
       sum(m.metered_wh) AS metered_wh, sum(m.cost) AS cost
FROM monthly m LEFT JOIN registry r USING (meter_id) GROUP BY 1, 2, 3
"""

REGIONAL_OUTAGE_LOSS_SQL = _PRICED_REG + """,
loss AS (
  SELECT meter_id, sum(cost) AS total_revenue, sum(cost) / count(DISTINCT date) AS loss_per_day
  FROM priced_hours GROUP BY 1
)
SELECT r.region, count(*) AS n_meters, sum(l.loss_per_day) AS loss_per_day, sum(l.total_revenue) AS total_revenue
FROM loss l LEFT JOIN registry r USING (meter_id) GROUP BY 1
"""
