"""Level shifts against a search of all cuts, and smoothing against its definition step by step."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import cache

import numpy as np
import pytest

from meterlytics.operators import daily_levels

DAYS = "meter_id string, date date, kw double"
MONDAY = dt.date(2024, 1, 1)


def _cheapest(values: list[float], least: int) -> list[int]:
    """All ways to cut the series, by cost, then number of stretches, then earliest cuts."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))

    def cost(part: list[float]) -> float:
        mean = sum(part) / len(part)
        return sum((v - mean) ** 2 for v in part) + 3 * noise * math.log(n)

    @cache
    def cuts(start: int) -> tuple:
        found = [()] if start == n else []
        for end in range(start + least, n + 1):
            found += [(start, *rest) for rest in cuts(end)]
        return tuple(found)

    def total(starts: tuple) -> float:
        return sum(cost(values[a:b]) for a, b in zip(starts, (*starts[1:], n)))

    lowest = min(map(total, cuts(0)))
    equal = [c for c in cuts(0) if total(c) <= lowest + 1e-9 * sum(v * v for v in values)]
    return list(min(equal, key=lambda c: (len(c), c)))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_cost_least_of_all(seed):
    draw = random.Random(seed)
    values = [draw.choice([0.0, 3.0, 6.0])] * 4
    while len(values) < 17:
        values += [values[-1] + draw.choice([0, 0, 4, -4]) + draw.choice([0, 0.5]) * draw.random()] * draw.choice([1, 3])
    assert daily_levels.stretch_starts(np.array(values), least=3) == _cheapest(values, 3)


def test_shifts_are_dated_and_do_not_depend_on_size(spark):
    def days(meter, levels, factor=1.0):
        draw, rows, date = random.Random(4), [], MONDAY
        for level in levels:
            for _ in range(20):
                rows.append((meter, date, factor * (level + draw.uniform(-0.1, 0.1))))
                date += dt.timedelta(days=draw.choice([1, 1, 5]))
        return rows

    rows = days("a", [1, 3, 2]) + days("b", [1, 3, 2], factor=1e4) + days("steady", [2, 2]) + days("short", [1]) + [("flat", MONDAY + dt.timedelta(days=i), 0.1) for i in range(60)]
    random.Random(1).shuffle(rows)
    got = daily_levels.level_shifts(spark.createDataFrame(rows, DAYS)).collect()
    dates = {m: sorted(d for name, d, _ in rows if name == m) for m in "ab"}
    assert {(r.meter_id, r.shift_date) for r in got} == {(m, dates[m][i]) for m in "ab" for i in (20, 40)}
    first = min((r for r in got if r.meter_id == "a"), key=lambda r: r.shift_date)
    assert (first.kw_before, first.kw_after) == (pytest.approx(1, abs=0.05), pytest.approx(3, abs=0.05))


def _followed(days: list[tuple[dt.date, float]]) -> tuple[list[float], float | None]:
    fits = []
    for a in (0.1, 0.3, 0.5):
        for b in (0, 0.1):
            for g in (0.1, 0.3):
                (last, level), trend, season, squares = (days[0][0], 24 * days[0][1]), 0.0, [0.0] * 7, 0.0
                for date, kw in days[1:]:
                    k, weekday = (date - last).days, date.weekday()
                    error = 24 * kw - (level + k * trend + season[weekday])
                    level, trend = level + k * trend + a * error, trend + a * b * error
                    season[weekday] += g * (1 - a) * error
                    last, squares = date, squares + error**2
                after = [last + dt.timedelta(days=h) for h in range(1, 8)]
                fits.append((squares, [level + h * trend + season[d.weekday()] for h, d in enumerate(after, 1)]))
    squares, forecasts = min(fits, key=lambda fit: fit[0])
    return forecasts, math.sqrt(squares / (len(days) - 1)) if len(days) > 1 else None


def test_smoothing_follows_each_meters_days(spark):
    draw, series = random.Random(6), {}
    for meter, n in {"year": 200, "week": 7, "two": 2, "one": 1}.items():
        dates = sorted(draw.sample(range(2 * n), n))
        series[meter] = [(MONDAY + dt.timedelta(days=d), 1 + 0.01 * d + (d % 7 > 4) + draw.random()) for d in dates]
    rows = [(m, *day) for m, days in series.items() for day in days]
    draw.shuffle(rows)
    got = {(r.meter_id, r.forecast_date): (r.forecast_kwh, r.rmse_kwh) for r in daily_levels.seasonal_smoothing(spark.createDataFrame(rows, DAYS)).collect()}
    assert len(got) == 28
    for meter, days in series.items():
        forecasts, error = _followed(days)
        for h, kwh in enumerate(forecasts, 1):
            found = got[meter, days[-1][0] + dt.timedelta(days=h)]
            assert found == (pytest.approx(kwh), error if error is None else pytest.approx(error))
