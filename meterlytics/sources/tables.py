"""Parquet tables of a data folder: ``meter_lines``, ``meter_feed`` and ``meters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a frame as a new table and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def meter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines: meter_id, source_file, line_no, landed_at, line."""
    return read_table(spark, data_dir, "meter_lines")


def meter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushed feed messages, delivered at least once."""
    return read_table(spark, data_dir, "meter_feed")


def meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter registry, one row per meter."""
    return read_table(spark, data_dir, "meters")
