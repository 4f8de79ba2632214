"""Scenario forecasts over fitted series parameters.

Inputs are ``params`` frames (one row per series with n_periods, drift, volatility,
anchor_period, anchor_wh).  One-step forecasts draw their scenarios as an array inside
the row, so they need no shuffle.  The 52-week horizon compounds thousands of paths for
each series; they stay arrays of one series at a time in an Arrow batch, and only the
reported values become rows.  Series are dealt out evenly before, as each takes as long.

Scenarios keep the project's arithmetic: uniform shocks on [0, 1), the 11th smallest
scenario reported, drift/volatility updated per step as if a zero change were added.
Draws are hashed from their identity (see :mod:`meterlytics.functions.draws`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics.functions.draws import DrawFn, PathDrawFn, hashed_paths, hashed_uniform
from meterlytics.schema import (
    DEFAULT_SEED,
    HORIZON_PATHS,
    HORIZON_STEPS,
    HORIZON_WEEKS,
    NEXT_DAY_DRAWS,
    PEAK_DRAWS,
    REPORTED_RANK,
)

DAYS_PER_WEEK = 7


def one_step_forecast_kwh(
    keys: Sequence[str],
    n_draws: int,
    rank: int,
    draw: DrawFn,
    tag: str,
) -> Column:
    """The rank-th smallest of n_draws scenarios anchor_wh * (1 + drift + volatility * U) / 1000."""
    mu, sigma, anchor = F.col("drift"), F.col("volatility"), F.col("anchor_wh")
    ident = [F.lit(tag)] + [F.col(k) for k in keys]

    def scenario(p: Column) -> Column:
        u = draw(*ident, F.lit(0), p, F.lit(1))
        return anchor * (F.lit(1.0) + mu + sigma * u) / F.lit(1000.0)

    draws = F.transform(F.sequence(F.lit(0), F.lit(n_draws - 1)), scenario)
    return F.when(mu.isNotNull(), F.get(F.array_sort(draws), F.lit(rank - 1)))


def forecast_next_day(
    params: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    n_draws: int = NEXT_DAY_DRAWS,
    rank: int = REPORTED_RANK,
    seed: int = DEFAULT_SEED,
    draw: DrawFn | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tomorrow's kWh per series: the rank-th smallest of n_draws one-step scenarios.

    Columns named in ``carried`` pass through and do not change the draws.
    """
    draw = draw or hashed_uniform(seed)
    return params.select(
        *keys,
        *carried,
        F.date_add("anchor_period", 1).alias("forecast_date"),
        one_step_forecast_kwh(keys, n_draws, rank, draw, "day").alias("forecast_kwh"),
    )


def forecast_peak_load(
    params: DataFrame,
    keys: Sequence[str] = ("meter_id", "day_type"),
    n_draws: int = PEAK_DRAWS,
    rank: int = REPORTED_RANK,
    seed: int = DEFAULT_SEED,
    draw: DrawFn | None = None,
) -> DataFrame:
    """Next month's peak-window kWh per meter and day type, anchor carried over."""
    draw = draw or hashed_uniform(seed)
    return params.select(
        *keys,
        "anchor_period",
        one_step_forecast_kwh(keys, n_draws, rank, draw, "peak").alias("forecast_kwh"),
    )


def step_columns(steps: int = HORIZON_STEPS) -> list[tuple[Column, Column]]:
    """(m[t], s[t]) for t = 1..steps, from n_periods, drift and volatility.

    Each step adds one zero change to the fit: m[t] = mu * n / (n + t) and
    s[t] = sqrt((sigma^2 * n + m[1]^2 + ... + m[t]^2) / (n + t)).
    """
    n = F.col("n_periods").cast("double")
    mu, sigma = F.col("drift"), F.col("volatility")
    out = []
    squares = F.lit(0.0)
    for t in range(1, steps + 1):
        m = mu * n / (n + F.lit(float(t)))
        squares = squares + m * m
        s = F.sqrt((sigma * sigma * n + squares) / (n + F.lit(float(t))))
        out.append((m, s))
    return out


def step_parameters(params: DataFrame, keys: Sequence[str] = ("meter_id",), steps: int = HORIZON_STEPS) -> DataFrame:
    """Updated drift and volatility at horizon steps 1..steps, one row per step."""
    structs = [
        F.struct(F.lit(t).alias("step"), m.alias("step_drift"), s.alias("step_volatility"))
        for t, (m, s) in enumerate(step_columns(steps), start=1)
    ]
    return params.select(*keys, F.inline(F.array(*structs)))


def forecast_calendar(
    anchors: DataFrame, keys: Sequence[str] = ("meter_id",), weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """The weeks x 7 dates after each anchor_period, labelled week and day."""
    return (
        anchors.select(*keys, "anchor_period", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
        .select(*keys, "anchor_period", "week", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))).alias("day"))
        .select(
            *keys,
            F.col("week").cast("int").alias("week"),
            F.col("day").cast("int").alias("day"),
            F.date_add("anchor_period", F.col("week") * DAYS_PER_WEEK + F.col("day") + 1).alias("forecast_date"),
        )
    )


def reported_paths(start: float, drifts: np.ndarray, volatilities: np.ndarray, draws: np.ndarray, rank: int) -> np.ndarray:
    """The rank-th smallest path value of each week (row) and day (column) of one series.

    ``draws`` has a row of steps for every week and path.  Steps 2 to 8 give days 0 to 6, each
    with one extra value of 0.0.
    """
    step = np.arange(1, len(drifts) + 1)
    paths = start * np.cumprod(1.0 + drifts * step + volatilities * np.sqrt(step) * draws, axis=2)
    weeks, n_paths, steps = paths.shape
    values = np.zeros((weeks, steps - 1, n_paths + 1))
    values[:, :, :n_paths] = paths[:, :, 1:].transpose(0, 2, 1)
    return np.partition(values, rank - 1, axis=2)[:, :, rank - 1]


def forecast_horizon(
    params: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    start_col: str = "start_kwh",
    weeks: int = HORIZON_WEEKS,
    n_paths: int = HORIZON_PATHS,
    rank: int = REPORTED_RANK,
    seed: int = DEFAULT_SEED,
    draw: PathDrawFn | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """kWh for each of the weeks x 7 days after each series' anchor.

    ``params`` must carry ``start_col``, the path start (the reported next-day value).
    Per week, n_paths paths compound P[t] = P[t-1] * (1 + m[t] * t + s[t] * U * sqrt(t))
    for t = 1..8; day d reports the rank-th smallest of the P[d + 2] values and one
    extra 0.0.  Every week restarts from the same start.
    """
    draw = draw or hashed_paths(seed)
    if partitions is None:
        partitions = int(params.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drifts, volatilities = zip(*step_columns(DAYS_PER_WEEK + 1))
    series = params.select(
        *keys,
        "anchor_period",
        F.xxhash64(F.lit("horizon"), *[F.col(k) for k in keys]).alias("_series"),
        F.when(F.col("drift").isNotNull(), F.col(start_col)).alias("_start"),
        F.array(*drifts).alias("_drifts"),
        F.array(*volatilities).alias("_volatilities"),
    ).repartition(partitions, *keys)

    @F.pandas_udf("array<double>")
    def simulated(names: pd.Series, starts: pd.Series, drifts: pd.Series, volatilities: pd.Series) -> pd.Series:
        found = []
        for name, start, m, s in zip(names, starts, drifts, volatilities):
            known = pd.notna(start)
            found.append(reported_paths(start, m, s, draw(name, (weeks, n_paths, len(m))), rank).ravel() if known else None)
        return pd.Series(found, dtype=object)

    day_number = F.sequence(F.lit(0), F.lit(weeks * DAYS_PER_WEEK - 1))
    values = series.select(*keys, "anchor_period", simulated("_series", "_start", "_drifts", "_volatilities").alias("_values"))
    return values.select("*", F.explode(day_number).alias("_day")).select(
        *keys,
        F.floor(F.col("_day") / DAYS_PER_WEEK).cast("int").alias("week"),
        (F.col("_day") % DAYS_PER_WEEK).cast("int").alias("day"),
        F.date_add("anchor_period", F.col("_day") + 1).alias("forecast_date"),
        F.get("_values", F.col("_day")).alias("forecast_kwh"),
    )
