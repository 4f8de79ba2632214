"""Series statistics: period-to-period changes, drift, volatility and anchors.

A series has one row per (keys..., period) with ``energy_wh``.  Daily series have at
most one row per day and peak series one per month, so a window partitioned by meter
holds a few thousand rows at most, whatever the size of the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST = "latest"
MONTH_FIRST = "month_first"


def period_changes(series: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Relative change from the previous period with data: (prev - energy) / prev.

    Growth gives a negative change.  Null on the first period and when prev is 0.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    prev = F.lag("energy_wh").over(w)
    return series.select(*keys, "period", "energy_wh", prev.alias("prev_wh")).withColumn(
        "change", F.try_divide(F.col("prev_wh") - F.col("energy_wh"), F.col("prev_wh"))
    )


def _anchor_order(how: str) -> Column:
    if how == LATEST:
        return F.col("period")
    if how == MONTH_FIRST:
        # Greatest month number first, then greatest year: the latest December wins.
        return F.month("period") * F.lit(100000) + F.year("period")
    raise ValueError(f"unknown anchor rule {how!r}")


def series_params(
    changes: DataFrame, keys: Sequence[str] = ("meter_id",), anchor: str = LATEST
) -> DataFrame:
    """Fit n_periods, drift, volatility and the anchor in one aggregate per series.

    drift = sum of the n - 1 changes / n; volatility = sqrt(sum((change - drift)^2) / (n - 1)),
    written as var_pop + squared offset so it is one numerically stable pass.  Both are null
    when n < 2 or any change is undefined.
    """
    n = F.count(F.lit(1))
    n_changes = F.count("change")
    order = _anchor_order(anchor)
    drift = F.when((n >= 2) & (n_changes == n - 1), F.sum("change") / n)
    agg = changes.groupBy(*keys).agg(
        n.alias("n_periods"),
        drift.alias("drift"),
        F.var_pop("change").alias("_var"),
        F.avg("change").alias("_mean"),
        F.max_by("period", order).alias("anchor_period"),
        F.max_by("energy_wh", order).alias("anchor_wh"),
    )
    volatility = F.when(
        F.col("drift").isNotNull(),
        F.sqrt(F.col("_var") + F.pow(F.col("_mean") - F.col("drift"), 2)),
    )
    return agg.select(
        *keys,
        "n_periods",
        "drift",
        volatility.alias("volatility"),
        "anchor_period",
        "anchor_wh",
    )


def latest_day(series: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Each series' latest period and its energy: the anchor of the daily forecasts."""
    return series.groupBy(*keys).agg(
        F.max("period").alias("anchor_period"),
        F.max_by("energy_wh", "period").alias("anchor_wh"),
    )


def anchor_month(series: DataFrame, keys: Sequence[str] = ("meter_id", "day_type")) -> DataFrame:
    """The period with the greatest (month, year), month compared first, and its energy."""
    order = _anchor_order(MONTH_FIRST)
    return series.groupBy(*keys).agg(
        F.max_by("period", order).alias("anchor_period"),
        F.max_by("energy_wh", order).alias("anchor_wh"),
    )
