"""Shared first steps of the jobs: read a data folder, ingest, roll up and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import cleaning, rollups
from meterlytics.sources import tables


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of the export lines in ``data_dir`` (bad lines set aside)."""
    return cleaning.ingest_readings(tables.meter_lines(spark, data_dir))


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals of the export readings."""
    return rollups.hourly_totals(readings(spark, data_dir))


def priced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals priced under the default tariff."""
    return rollups.priced(hourly_totals(spark, data_dir))
