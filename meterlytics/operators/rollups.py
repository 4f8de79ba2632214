"""Hourly, daily and monthly rollups and the series the forecasts read.

Rollups carry *totals* (counts and sums, voltage and current as sums too) so that
every coarser grain is an exact regrouping of the hourly totals: means stay weighted
by readings, and each aggregate is a partial-then-final hash aggregate that combines
map-side before the shuffle, which keeps a hot meter from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import calendar, tariff
from meterlytics.schema import DEFAULT_RATES, PEAK_FIRST_HOUR, PEAK_LAST_HOUR

# Summed columns of a totals frame.
SUM_COLUMNS = [
    "n_readings",
    "active_kw_sum",
    "reactive_kvar_sum",
    "voltage_v_sum",
    "intensity_a_sum",
    "sub1_wh",
    "sub2_wh",
    "sub3_wh",
]

ROLLUP_MEASURES = [
    "n_readings",
    "active_kw_sum",
    "reactive_kvar_sum",
    "voltage_v",
    "intensity_a",
    "sub1_wh",
    "sub2_wh",
    "sub3_wh",
    "energy_wh",
    "metered_wh",
]


def energy_wh(active_kw_sum: Column) -> Column:
    """Whole-house energy of summed one-minute active power readings, in Wh."""
    return active_kw_sum * F.lit(1000.0) / F.lit(60.0)


def hourly_totals(readings: DataFrame, by: Sequence[str] = (), counted: str | None = None) -> DataFrame:
    """Counts and sums per (meter_id, date, hour) of the wall clock, and per value of the columns in ``by``.

    With ``counted``, only readings in which this column is not null are counted.
    """
    ts = F.col("ts")
    return readings.groupBy(
        *by, "meter_id", ts.cast("date").alias("date"), F.hour(ts).cast("int").alias("hour")
    ).agg(
        F.count(counted or F.lit(1)).alias("n_readings"),
        F.sum("active_kw").alias("active_kw_sum"),
        F.sum("reactive_kvar").alias("reactive_kvar_sum"),
        F.sum("voltage_v").alias("voltage_v_sum"),
        F.sum("intensity_a").alias("intensity_a_sum"),
        F.sum("sub1_wh").alias("sub1_wh"),
        F.sum("sub2_wh").alias("sub2_wh"),
        F.sum("sub3_wh").alias("sub3_wh"),
    )


def priced(totals: DataFrame, rates: Sequence[float] = DEFAULT_RATES) -> DataFrame:
    """Add rate and cost to hourly totals; only the sub-metered energy is charged."""
    metered = F.col("sub1_wh") + F.col("sub2_wh") + F.col("sub3_wh")
    rate = tariff.hourly_rate(F.col("hour"), rates)
    return totals.withColumn("rate", rate).withColumn("cost", tariff.hour_cost(metered, F.col("rate")))


def regroup(totals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum totals up to coarser keys, carrying cost when the input has it."""
    sums = [F.sum(c).alias(c) for c in SUM_COLUMNS]
    if "cost" in totals.columns:
        sums.append(F.sum("cost").alias("cost"))
    return totals.groupBy(*keys).agg(*sums)


def finish(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn totals into the published rollup columns: means, energy and metered energy."""
    n = F.col("n_readings")
    cols = [F.col(k) for k in keys] + [
        n.cast("long").alias("n_readings"),
        F.col("active_kw_sum"),
        F.col("reactive_kvar_sum"),
        (F.col("voltage_v_sum") / n).alias("voltage_v"),
        (F.col("intensity_a_sum") / n).alias("intensity_a"),
        F.col("sub1_wh"),
        F.col("sub2_wh"),
        F.col("sub3_wh"),
        energy_wh(F.col("active_kw_sum")).alias("energy_wh"),
        (F.col("sub1_wh") + F.col("sub2_wh") + F.col("sub3_wh")).alias("metered_wh"),
    ]
    if "cost" in totals.columns:
        cols.append(F.col("cost"))
    return totals.select(*cols)


def rollup_hourly(totals: DataFrame) -> DataFrame:
    """One row per (meter_id, date, hour): sums, means, energy_wh and metered_wh."""
    return finish(totals.drop("rate", "cost"), ["meter_id", "date", "hour"])


def price_hours(priced_totals: DataFrame) -> DataFrame:
    """Each priced meter-hour with its rate and cost."""
    return priced_totals.select(
        "meter_id",
        "date",
        "hour",
        F.col("n_readings").cast("long").alias("n_readings"),
        energy_wh(F.col("active_kw_sum")).alias("energy_wh"),
        (F.col("sub1_wh") + F.col("sub2_wh") + F.col("sub3_wh")).alias("metered_wh"),
        "rate",
        "cost",
    )


def rollup_daily(priced_totals: DataFrame) -> DataFrame:
    """One row per (meter_id, date), means weighted by readings, cost summed over hours."""
    return finish(regroup(priced_totals, ["meter_id", "date"]), ["meter_id", "date"])


def rollup_monthly(priced_totals: DataFrame) -> DataFrame:
    """One row per (meter_id, year, month) with the same measures as the daily rollup."""
    keys = [
        "meter_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
    ]
    return finish(regroup(priced_totals, keys), ["meter_id", "year", "month"])


def daily_series(totals: DataFrame) -> DataFrame:
    """Each meter's daily whole-house energy as a dated series (days with data only)."""
    return totals.groupBy("meter_id", F.col("date").alias("period")).agg(
        energy_wh(F.sum("active_kw_sum")).alias("energy_wh")
    )


def daily_series_from_readings(readings: DataFrame) -> DataFrame:
    """The daily series aggregated straight from readings, for jobs that need no hourly grain."""
    return readings.groupBy("meter_id", F.col("ts").cast("date").alias("period")).agg(
        energy_wh(F.sum("active_kw")).alias("energy_wh")
    )


def peak_series(
    totals: DataFrame, first: int = PEAK_FIRST_HOUR, last: int = PEAK_LAST_HOUR
) -> DataFrame:
    """Monthly peak-window energy per meter, split into weekday and weekend series."""
    return (
        totals.filter(F.col("hour").between(first, last))
        .groupBy(
            "meter_id",
            calendar.day_type(F.col("date")).alias("day_type"),
            calendar.month_start(F.col("date")).alias("period"),
        )
        .agg(energy_wh(F.sum("active_kw_sum")).alias("energy_wh"))
    )


def peak_series_from_readings(
    readings: DataFrame, first: int = PEAK_FIRST_HOUR, last: int = PEAK_LAST_HOUR
) -> DataFrame:
    """The peak series aggregated straight from readings, for jobs that need no hourly grain."""
    date = F.col("ts").cast("date")
    return (
        readings.filter(F.hour("ts").between(first, last))
        .groupBy(
            "meter_id",
            calendar.day_type(date).alias("day_type"),
            calendar.month_start(date).alias("period"),
        )
        .agg(energy_wh(F.sum("active_kw")).alias("energy_wh"))
    )
