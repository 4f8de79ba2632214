"""Operators that match readings with the meter registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalised_regions(meters: DataFrame) -> DataFrame:
    """meter_id and region trimmed and lower-cased (' EAST', 'East ' and 'east' are one)."""
    return meters.select("meter_id", F.lower(F.regexp_replace("region", r"\A\s+|\s+\z", "")).alias("region"))


def with_region(rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Attach the normalised region; null for unregistered meters or a null region.

    The registry has one row per meter.  The join lets adaptive execution pick a broadcast
    from the registry's measured size, and fall back to a shuffle join when it is large.
    """
    return rows.join(normalised_regions(meters), "meter_id", "left")


def unregistered(counts: DataFrame, meters: DataFrame) -> DataFrame:
    """Rows of (meter_id, ...) whose meter_id is not in the registry (exact match)."""
    return counts.join(meters.select("meter_id"), "meter_id", "left_anti")
