"""Line cleaning and ingest jobs over the ``meter_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from meterlytics.operators import cleaning, features
from meterlytics.plans import common, sql_common
from meterlytics.schema import MEASURES, READINGS_SCHEMA
from meterlytics.session import fresh_work_dir
from meterlytics.sources import tables


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, on_error: str = "drop") -> DataFrame:
    """Ingest raw lines into ``out_dir/readings`` and ``out_dir/quarantine``; return the readings table.

    In fail mode the first bad line stops the job before anything is written.  Raw lines
    arrive file by file and each export file holds one meter, so a scan task sees few
    meters; sorting inside each task groups them, and every task writes one file per meter
    it holds.  No shuffle or sampling pass is needed, lines are parsed once per output, and
    a meter with a large share of the readings stays spread over the tasks that read it.
    """
    readings = cleaning.ingest_readings(lines, on_error=on_error)
    cleaning.quarantine_bad_lines(lines).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    readings_dir = os.path.join(out_dir, "readings")
    readings.sortWithinPartitions("meter_id", "ts").write.mode("errorifexists").partitionBy("meter_id").parquet(
        readings_dir
    )
    return spark.read.schema(READINGS_SCHEMA).parquet(readings_dir).select("meter_id", "ts", *MEASURES)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without the missing-value marker '?'."""
    lines = tables.meter_lines(spark, data_dir)
    return cleaning.drop_missing(lines).select("meter_id", "source_file", "line_no", "line")


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without the header text."""
    lines = tables.meter_lines(spark, data_dir)
    return cleaning.drop_headers(lines).select("meter_id", "source_file", "line_no", "line")


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid export line (drop mode), written and read back."""
    return run_ingest(spark, tables.meter_lines(spark, data_dir), fresh_work_dir(spark, "ingest"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad export lines with the first rule they fail."""
    return cleaning.quarantine_bad_lines(tables.meter_lines(spark, data_dir))


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with date, weekday, month, year and hour."""
    return features.with_calendar(common.readings(spark, data_dir))


def with_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their epoch-millisecond id."""
    return features.with_epoch_ms(common.readings(spark, data_dir))


def with_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with whole-house energy in Wh."""
    return features.with_energy(common.readings(spark, data_dir))


def with_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with sub-metered energy in Wh."""
    return features.with_metered(common.readings(spark, data_dir))


DROP_MISSING_SQL = """
SELECT meter_id, source_file, line_no, line FROM meter_lines WHERE NOT contains(line, '?')
"""

DROP_HEADERS_SQL = """
SELECT meter_id, source_file, line_no, line FROM meter_lines
WHERE NOT contains(line, 'Global_active_power;Global_reactive_power')
"""

INGEST_READINGS_SQL = (
    "WITH "
    + sql_common.READINGS
    + """
SELECT meter_id, ts, active_kw, reactive_kvar, voltage_v, intensity_a, sub1_wh, sub2_wh, sub3_wh
FROM readings
"""
)

QUARANTINE_BAD_LINES_SQL = (
    "WITH "
    + sql_common.CLASSIFIED_LINES
    + """
SELECT meter_id, source_file, line_no, line, reason FROM classified WHERE line_class = 'bad'
"""
)

WITH_CALENDAR_SQL = (
    "WITH "
    + sql_common.READINGS
    + """
SELECT meter_id, ts, CAST(ts AS DATE) AS date, CAST(dayofweek(ts) AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       CAST(hour(ts) AS INTEGER) AS hour
FROM readings
"""
)

WITH_EPOCH_MS_SQL = (
    "WITH "
    + sql_common.READINGS
    + """
SELECT meter_id, ts, epoch_us(ts) // 1000 AS epoch_ms FROM readings
"""
)

WITH_ENERGY_SQL = (
    "WITH "
    + sql_common.READINGS
    + """
SELECT meter_id, ts, active_kw, active_kw * 1000 / 60 AS energy_wh FROM readings
"""
)

WITH_METERED_SQL = (
    "WITH "
    + sql_common.READINGS
    + """
SELECT meter_id, ts, sub1_wh + sub2_wh + sub3_wh AS metered_wh FROM readings
"""
)
