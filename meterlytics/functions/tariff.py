"""Time-of-use tariff lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlytics.schema import DEFAULT_RATES


def hourly_rate(hour: Column, rates: Sequence[float] = DEFAULT_RATES) -> Column:
    """Price per kWh for a clock hour 0-23, looked up in a 24-entry rate table."""
    if len(rates) != 24:
        raise ValueError("a tariff needs one rate for each of the 24 hours")
    return F.get(F.array(*[F.lit(float(r)) for r in rates]), hour)


def hour_cost(metered_wh: Column, rate: Column) -> Column:
    """Cost of an hour: sub-metered energy in kWh times the rate."""
    return metered_wh * rate / F.lit(1000.0)
