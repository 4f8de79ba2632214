"""Revenue analyses over priced meter-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import calendar


def outage_revenue_loss(priced_totals: DataFrame) -> DataFrame:
    """Revenue a one-day outage loses per meter: total cost / days with data.

    Hours are first summed per day (one row per meter-day), so the day count is a plain
    count and no distinct aggregate is needed.
    """
    days = priced_totals.groupBy("meter_id", "date").agg(F.sum("cost").alias("cost"))
    return days.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("cost").alias("total_revenue"),
    ).select(
        "meter_id",
        "n_days",
        "total_revenue",
        (F.col("total_revenue") / F.col("n_days")).alias("loss_per_day"),
    )


def revenue_by_band(priced_hours: DataFrame) -> DataFrame:
    """Monthly revenue per meter split by tariff rate band."""
    return priced_hours.groupBy(
        "meter_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        "rate",
    ).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("metered_wh").alias("metered_wh"),
        F.sum("cost").alias("cost"),
    )


def day_type_hourly_profile(priced_hours: DataFrame) -> DataFrame:
    """Average energy and cost per hour of day, separately for weekdays and weekends.

    Each input row is one (meter, date, hour), so the row count is the number of days.
    """
    return (
        priced_hours.groupBy("meter_id", calendar.day_type(F.col("date")).alias("day_type"), "hour")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum("energy_wh").alias("energy_wh"),
            F.sum("cost").alias("cost"),
        )
        .select(
            "meter_id",
            "day_type",
            "hour",
            "n_days",
            (F.col("energy_wh") / F.col("n_days")).alias("mean_energy_wh"),
            (F.col("cost") / F.col("n_days")).alias("mean_cost"),
        )
    )


def top_meters(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The k meters with the most energy per calendar month; ties go to the smaller meter_id.

    The rank filter becomes a per-partition top-k before the shuffle, so only k rows per
    month and map task travel, however many meters there are.
    """
    w = Window.partitionBy("year", "month").orderBy(F.col("energy_wh").desc(), F.col("meter_id").asc())
    return (
        monthly.select("meter_id", "year", "month", "energy_wh")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "meter_id", "energy_wh")
    )
