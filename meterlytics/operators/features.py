"""Per-reading derived columns and the day-type and peak-window filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import calendar
from meterlytics.schema import PEAK_FIRST_HOUR, PEAK_LAST_HOUR


def with_calendar(readings: DataFrame) -> DataFrame:
    """Add date, day_of_week (Sunday 0), month 1-12, full year and hour from the wall clock."""
    ts = F.col("ts")
    date = ts.cast("date")
    return readings.select(
        "meter_id",
        "ts",
        date.alias("date"),
        calendar.day_of_week(date).cast("int").alias("day_of_week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        F.hour(ts).cast("int").alias("hour"),
    )


def with_epoch_ms(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add each reading's id: whole milliseconds since the epoch.

    The wall-clock time is read in ``tz`` (UTC by default), never in the session's zone.
    """
    if tz == "UTC":
        epoch = calendar.epoch_millis(F.col("ts"))
    else:
        epoch = calendar.epoch_millis_in_zone(F.col("ts"), tz)
    return readings.select("meter_id", "ts", epoch.alias("epoch_ms"))


def with_energy(readings: DataFrame) -> DataFrame:
    """Add whole-house energy in Wh, each reading counting as one minute of active power."""
    return readings.select(
        "meter_id", "ts", "active_kw", (F.col("active_kw") * 1000.0 / 60.0).alias("energy_wh")
    )


def with_metered(readings: DataFrame) -> DataFrame:
    """Add the energy seen by the three sub-meters, in Wh."""
    return readings.select(
        "meter_id", "ts", (F.col("sub1_wh") + F.col("sub2_wh") + F.col("sub3_wh")).alias("metered_wh")
    )


def peak_hours(hours: DataFrame, first: int = PEAK_FIRST_HOUR, last: int = PEAK_LAST_HOUR) -> DataFrame:
    """Keep meter-hours inside the peak window, hours first..last inclusive."""
    return hours.filter(F.col("hour").between(first, last))


def weekends(hours: DataFrame) -> DataFrame:
    """Keep meter-hours whose date is a Saturday or Sunday, at any hour."""
    return hours.filter(calendar.is_weekend(F.col("date")))


def weekdays(hours: DataFrame) -> DataFrame:
    """Keep meter-hours whose date is Monday to Friday; there is no holiday calendar."""
    return hours.filter(~calendar.is_weekend(F.col("date")))
