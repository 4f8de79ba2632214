"""Level shifts and seasonal smoothing of each meter's daily mean load.

Both follow one meter's days in order, which no built-in function does; a meter has one row for
each day of its life, so one task takes its whole series.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of a stretch at least, and the weight of a stretch against the spread within stretches.
LEAST_DAYS = 14
STRETCH_WEIGHT = 3.0

#: Totals nearer to each other than this share of the squared values count as equal.
EQUAL_SHARE = 1e-9

#: How fast level, trend and weekday rhythm follow an error; each meter takes the set that fits best.
SMOOTHINGS = np.array(list(product((0.1, 0.3, 0.5), (0.0, 0.1), (0.1, 0.3))))

FORECAST_DAYS = 7
HOURS = 24


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean active power of each meter and date with readings: meter_id, date, kw."""
    return readings.groupBy("meter_id", F.col("ts").cast("date").alias("date")).agg(F.avg("active_kw").alias("kw"))


def stretch_starts(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the stretches of a series start, if it is cut so that their spread and number cost least.

    A cut costs the squared deviations from each stretch's mean, plus a price for each stretch that
    grows with the noise between neighbours.  Of equal cuts the one with the fewest stretches is
    taken, then the earliest.  ``best[i]`` is solved from the end: what the values from i on cost.
    """
    n = len(values)
    price = STRETCH_WEIGHT * np.log(n) * (np.diff(values) ** 2).sum() / (2 * (n - 1))
    equal = EQUAL_SHARE * (values**2).sum()
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], part.cumsum())) for part in (centred, centred**2))
    best, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0.0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        totals = spread + price + best[ends]
        near = np.flatnonzero(totals <= totals.min() + equal)
        chosen = near[count[ends[near]].argmin()]
        best[i], count[i], following[i] = totals[chosen], 1 + count[ends[chosen]], ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(days: DataFrame) -> DataFrame:
    """Dates on which a meter's usual load moved to a new level: meter_id, shift_date, kw_before, kw_after.

    Missing dates are skipped.  Meters with fewer than two stretches' days have no shifts.
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        values = days["kw"].to_numpy()
        starts = stretch_starts(values) if len(values) >= 2 * LEAST_DAYS else [0]
        means = [part.mean() for part in np.split(values, starts[1:])]
        found = {"shift_date": days["date"].iloc[starts[1:]], "kw_before": means[:-1], "kw_after": means[1:]}
        return pd.DataFrame(found).assign(meter_id=days["meter_id"].iloc[0])

    return days.groupBy("meter_id").applyInPandas(shifts, "meter_id string, shift_date date, kw_before double, kw_after double")


def smoothed(numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Forecasts for the days after a series, and the root mean squared error of its one-step forecasts.

    ``numbers`` counts the values' days from a Monday.  All smoothings are carried along together.
    """
    follow, trend_follow, season_follow = SMOOTHINGS.T
    level, trend, season = np.full(len(SMOOTHINGS), values[0]), np.zeros(len(SMOOTHINGS)), np.zeros((7, len(SMOOTHINGS)))
    squares = np.zeros(len(SMOOTHINGS))
    for gap, weekday, value in zip(np.diff(numbers), numbers[1:] % 7, values[1:]):
        error = value - (level + gap * trend + season[weekday])
        level = level + gap * trend + follow * error
        trend = trend + follow * trend_follow * error
        season[weekday] += season_follow * (1 - follow) * error
        squares += error**2
    best = np.flatnonzero(squares <= squares.min() * (1 + EQUAL_SHARE))[0]
    ahead = np.arange(1, FORECAST_DAYS + 1)
    forecasts = level[best] + ahead * trend[best] + season[(numbers[-1] + ahead) % 7, best]
    return forecasts, float(np.sqrt(squares[best] / (len(values) - 1))) if len(values) > 1 else None


def seasonal_smoothing(days: DataFrame) -> DataFrame:
    """Each meter's energy on the seven days after its last: meter_id, forecast_date, forecast_kwh, rmse_kwh.

    The error is null for a meter with a single date.
    """

    def forecast(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        dates = days["date"].to_numpy().astype("datetime64[D]")
        forecasts, error = smoothed(dates.astype(int) + 3, HOURS * days["kw"].to_numpy())  # 1970-01-01 was a Thursday
        after = (dates[-1] + np.arange(1, FORECAST_DAYS + 1)).astype("datetime64[D]").tolist()
        return pd.DataFrame({"meter_id": days["meter_id"].iloc[0], "forecast_date": after, "forecast_kwh": forecasts, "rmse_kwh": error})

    return days.groupBy("meter_id").applyInPandas(forecast, "meter_id string, forecast_date date, forecast_kwh double, rmse_kwh double")
