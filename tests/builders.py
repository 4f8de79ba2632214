"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterlytics.schema import METER_LINES_SCHEMA, READINGS_SCHEMA

LANDED = dt.datetime(2024, 3, 1, 0, 0, 0)


def lines_frame(spark: SparkSession, lines: list[str], meter_id: str = "M1", source_file: str | None = None) -> DataFrame:
    """One export file's lines as a meter_lines frame."""
    source_file = source_file or f"meter_id={meter_id}/2024-02/readings_test.txt"
    rows = [(meter_id, source_file, i + 1, LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, METER_LINES_SCHEMA)


def readings_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Readings from dicts holding meter_id, ts and any measures (others are 0)."""
    names = [f.name for f in READINGS_SCHEMA.fields]
    full = []
    for r in rows:
        full.append(tuple(r.get(n, "M1" if n == "meter_id" else 0.0) for n in names))
    return spark.createDataFrame(full, READINGS_SCHEMA)
