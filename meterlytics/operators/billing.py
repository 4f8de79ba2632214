"""Billing under tariff contracts, and the cost of the dearest hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import tariff
from meterlytics.schema import DEFAULT_RATES, PEAK_FIRST_HOUR, PEAK_LAST_HOUR


def has_usable_rates() -> Column:
    """Whether a contract names a finite price for each of the 24 hours."""
    finite = F.forall("rates", lambda r: r.isNotNull() & ~F.isnan(r) & (F.abs(r) < float("inf")))
    return F.coalesce((F.size("rates") == 24) & finite, F.lit(False))


def monthly_bills(readings: DataFrame, contracts: DataFrame, rates: Sequence[float] = DEFAULT_RATES) -> DataFrame:
    """Energy and cost per meter, month and currency, by the contract in force on each date.

    Of the usable contracts that cover a date, the one signed last applies; dates without one
    are billed at the default rates, without a currency.  Readings are summed to meter-hours
    before they meet the contracts, so a meter that reports often weighs no more than others.
    """
    ts = F.col("ts")
    hours = readings.groupBy("meter_id", ts.cast("date").alias("date"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("sub1_wh") + F.col("sub2_wh") + F.col("sub3_wh")).alias("metered_wh"),
    )
    currency = F.upper(F.regexp_replace("currency", r"\A\s+|\s+\z", ""))
    usable = contracts.filter(has_usable_rates()).select(
        F.col("meter_id").alias("_meter"),
        "valid_from",
        "valid_to",
        F.struct("signed_at", "contract_id").alias("_order"),
        F.struct(F.nullif(currency, F.lit("")).alias("currency"), "rates").alias("_terms"),
    )
    covers = (
        (F.col("meter_id") == F.col("_meter"))
        & (F.col("date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    )
    price = F.struct(F.col("_terms.currency").alias("currency"), F.get("_terms.rates", F.col("hour")).alias("rate"))
    priced = (
        hours.join(usable, covers, "left")
        .groupBy("meter_id", "date", "hour")
        .agg(
            F.max("n_readings").alias("n_readings"),
            F.max("metered_wh").alias("metered_wh"),
            F.max_by(price, F.col("_order")).alias("_price"),
        )
    )
    rate = F.coalesce("_price.rate", tariff.hourly_rate(F.col("hour"), rates))
    return priced.groupBy(
        "meter_id",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.col("_price.currency").alias("currency"),
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("metered_wh").alias("metered_wh"),
        F.sum(tariff.hour_cost(F.col("metered_wh"), rate)).alias("cost"),
    )


def peak_hours_by_tariff_band(priced_hours: DataFrame, rates: Sequence[float] = DEFAULT_RATES) -> DataFrame:
    """Monthly energy and cost in the dearest tariff band, in the peak window, and between the two."""
    dearest = [hour for hour, rate in enumerate(rates) if rate == max(rates)]
    window = range(PEAK_FIRST_HOUR, PEAK_LAST_HOUR + 1)
    parts = {"band": dearest, "window": list(window), "gap": [hour for hour in window if hour not in dearest]}
    sums = [
        F.sum(F.when(F.col("hour").isin(hours), F.col(measure)).otherwise(0.0)).alias(f"{part}_{unit}")
        for part, hours in parts.items()
        for measure, unit in (("energy_wh", "wh"), ("cost", "cost"))
    ]
    return priced_hours.groupBy(
        "meter_id", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(*sums)
