"""Backtest of the next-day forecast over every prefix of a daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions.draws import DrawFn, hashed_uniform
from meterlytics.schema import DEFAULT_SEED, NEXT_DAY_DRAWS, REPORTED_RANK


def forecast_backtest(
    changes: DataFrame,
    n_draws: int = NEXT_DAY_DRAWS,
    rank: int = REPORTED_RANK,
    seed: int = DEFAULT_SEED,
    draw: DrawFn | None = None,
) -> DataFrame:
    """Each day of a meter's series beside the forecast made from the days before it.

    ``changes`` are the rows of :func:`series.period_changes`.  The fits are running aggregates
    over one window.  A meter's draws are the same on all days and a scenario rises with its
    draw (or falls, if the anchor is negative), so the draws are ordered once for each meter and
    every day takes the one of the reported rank.
    """
    draw = draw or hashed_uniform(seed)
    in_order = Window.partitionBy("meter_id").orderBy("period")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    draws = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(n_draws - 1)),
            lambda i: draw(F.lit("day"), F.col("meter_id"), F.lit(0), i, F.lit(1)),
        )
    )
    picked = F.transform(F.array(draws), lambda d: F.struct(d[rank - 1].alias("low"), d[n_draws - rank].alias("high")))[0]
    fitted = changes.select(
        "meter_id",
        "period",
        "energy_wh",
        F.col("prev_wh").alias("_anchor"),
        F.row_number().over(in_order).alias("_row"),
        F.count("change").over(before).alias("_n_changes"),
        F.sum("change").over(before).alias("_sum"),
        F.avg("change").over(before).alias("_mean"),
        F.var_pop("change").over(before).alias("_var"),
    ).withColumn("_draws", F.when(F.col("_row") == 1, picked))

    n = F.col("_row") - 1
    drift = F.when((n >= 2) & (F.col("_n_changes") == n - 1), F.col("_sum") / n)
    volatility = F.sqrt(F.col("_var") + F.pow(F.col("_mean") - F.col("_drift"), 2))
    u = F.when(F.col("_anchor") < 0, F.col("_draws.high")).otherwise(F.col("_draws.low"))
    forecast = F.col("_anchor") * (F.lit(1.0) + F.col("_drift") + volatility * u) / F.lit(1000.0)
    return (
        fitted.withColumn("_draws", F.first("_draws", ignorenulls=True).over(whole))
        .filter(F.col("_row") > 1)
        .withColumn("_drift", drift)
        .select(
            "meter_id",
            "period",
            n.cast("long").alias("n_periods"),
            forecast.alias("forecast_kwh"),
            (F.col("energy_wh") / 1000.0).alias("actual_kwh"),
        )
        .withColumn("shortfall_kwh", F.col("actual_kwh") - F.col("forecast_kwh"))
    )


def backtest_summary(backtest: DataFrame) -> DataFrame:
    """Per meter: days forecast, the share of forecasts below the actual, and the mean shortfall."""
    made = backtest.filter(F.col("forecast_kwh").isNotNull())
    return made.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg((F.col("shortfall_kwh") > 0).cast("double")).alias("share_low"),
        F.avg("shortfall_kwh").alias("mean_shortfall_kwh"),
    )
