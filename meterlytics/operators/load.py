"""Hourly load of meters: unbroken series and the fleet's monthly peak hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import calendar
from meterlytics.operators import rollups

EPOCH = "1970-01-01"


def meter_hours(readings: DataFrame) -> DataFrame:
    """Readings and whole-house energy per (meter_id, date, hour)."""
    ts = F.col("ts")
    return readings.groupBy("meter_id", ts.cast("date").alias("date"), F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), rollups.energy_wh(F.sum("active_kw")).alias("energy_wh")
    )


def complete_hours(hours: DataFrame) -> DataFrame:
    """Fill the hours a meter missed between its first and last reading with its usual load.

    A missed hour gets the mean of the meter's measured hours of the same hour of day and day
    type, or of all its measured hours if there are none.  Each measured hour unfolds into
    itself and the gap that follows it.  All windows are within one meter, so one shuffle by
    meter serves them, and a meter has at most one row for each hour of its life.
    """
    number = F.unix_date("date").cast("long") * 24 + F.col("hour")
    numbered = hours.withColumn("_number", number)
    following = F.lead("_number").over(Window.partitionBy("meter_id").orderBy("_number"))
    last = F.coalesce(following, F.col("_number") + 1) - 1
    unfolded = numbered.withColumn("_last", last).select(
        "meter_id", "n_readings", "energy_wh", "_number", F.explode(F.sequence("_number", "_last")).alias("_at")
    )
    measured = F.col("_at") == F.col("_number")
    rows = unfolded.select(
        "meter_id",
        F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("_at") / 24).cast("int")).alias("date"),
        F.pmod("_at", F.lit(24)).cast("int").alias("hour"),
        F.when(measured, F.col("n_readings")).otherwise(0).cast("long").alias("n_readings"),
        (~measured).alias("is_estimated"),
        F.when(measured, F.col("energy_wh")).alias("energy_wh"),
    ).withColumn("_day_type", calendar.day_type(F.col("date")))
    alike = F.avg("energy_wh").over(Window.partitionBy("meter_id", "_day_type", "hour"))
    overall = F.avg("energy_wh").over(Window.partitionBy("meter_id"))
    return rows.withColumn("energy_wh", F.coalesce("energy_wh", alike, overall)).drop("_day_type")


def peak_hours_of_months(hours: DataFrame) -> DataFrame:
    """Each month's date and hour of greatest fleet energy, the earliest of equal ones.

    Sums of the same values can differ in their last digits, so hours are compared to a
    millionth of a Wh.
    """
    fleet = hours.groupBy("date", "hour").agg(F.sum("energy_wh").alias("fleet_wh"))
    order = F.struct(F.round("fleet_wh", 6), -F.unix_date("date"), -F.col("hour"))
    months = fleet.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
    peak = months.agg(F.max_by(F.struct("date", "hour", "fleet_wh"), order).alias("peak"))
    return peak.select("year", "month", "peak.date", "peak.hour", "peak.fleet_wh")


def coincident_peak(hours: DataFrame) -> DataFrame:
    """Every meter's share in its months' peak hours; null if the fleet's energy is 0.

    ``hours`` is read twice, so pass a stored table.  There is one peak a month, which keeps
    the joined side small whatever the size of the fleet.
    """
    shares = hours.join(peak_hours_of_months(hours), ["date", "hour"])
    return shares.select(
        "year",
        "month",
        "meter_id",
        F.col("date").alias("peak_date"),
        F.col("hour").alias("peak_hour"),
        "energy_wh",
        "fleet_wh",
        F.try_divide("energy_wh", "fleet_wh").alias("share"),
    )
