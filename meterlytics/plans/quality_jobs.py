"""Data-quality jobs over the export lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import quality, revenue
from meterlytics.plans import common, sql_common
from meterlytics.sources import tables


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which period each export meter covers, and the readings, days and files behind it."""
    return quality.meter_coverage(tables.meter_lines(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings, distinct minutes and missing-value lines per meter and day."""
    return quality.daily_completeness(tables.meter_lines(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings seen more than once for one meter and time."""
    return quality.duplicate_readings(tables.meter_lines(spark, data_dir))


def missing_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing-value lines in each export file."""
    return quality.missing_value_runs(tables.meter_lines(spark, data_dir))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each export file's lines split into classes, its period and landing lag."""
    return quality.file_quality_report(tables.meter_lines(spark, data_dir))


_C = "WITH " + sql_common.READINGS

METER_COVERAGE_SQL = _C + """
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
       count(DISTINCT ts) AS n_distinct_ts, count(DISTINCT CAST(ts AS DATE)) AS n_days,
       count(DISTINCT source_file) AS n_files
FROM readings GROUP BY 1
"""

DAILY_COMPLETENESS_SQL = _C + """
SELECT meter_id, CAST(line_ts AS DATE) AS date,
       count(*) FILTER (WHERE line_class = 'valid') AS n_readings,
       count(DISTINCT CASE WHEN line_class = 'valid' THEN date_trunc('minute', line_ts) END) AS n_minutes,
       count(*) FILTER (WHERE line_class = 'missing') AS n_missing
FROM classified
WHERE line_class = 'valid' OR (line_class = 'missing' AND line_ts IS NOT NULL)
GROUP BY 1, 2
"""

DUPLICATE_READINGS_SQL = _C + """
SELECT meter_id, ts, count(*) AS n_copies,
       count(DISTINCT (active_kw, reactive_kvar, voltage_v, intensity_a, sub1_wh, sub2_wh, sub3_wh)) AS n_versions,
       count(DISTINCT source_file) AS n_files
FROM readings GROUP BY 1, 2 HAVING count(*) >= 2
"""

MISSING_VALUE_RUNS_SQL = _C + """,
m AS (
  SELECT DISTINCT ON (source_file, line_no) meter_id, source_file, line_no, line_ts
  FROM classified WHERE contains(line, '?')
),
g AS (
  SELECT *, line_no - dense_rank() OVER (PARTITION BY source_file ORDER BY line_no) AS grp FROM m
)
SELECT meter_id, source_file, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       max(line_no) - min(line_no) + 1 AS n_lines,
       arg_min(line_ts, line_no) AS first_ts, arg_max(line_ts, line_no) AS last_ts
FROM g GROUP BY meter_id, source_file, grp
"""

FILE_QUALITY_REPORT_SQL = _C + """
SELECT source_file, any_value(meter_id) AS meter_id, max(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE line_class = 'missing') AS n_missing,
       count(*) FILTER (WHERE line_class = 'header') AS n_header,
       count(*) FILTER (WHERE line_class = 'bad') AS n_bad,
       count(*) FILTER (WHERE line_class = 'valid') AS n_valid,
       min(line_ts) FILTER (WHERE line_class = 'valid') AS first_ts,
       max(line_ts) FILTER (WHERE line_class = 'valid') AS last_ts,
       CAST(floor((epoch_us(max(landed_at)) - epoch_us(max(line_ts) FILTER (WHERE line_class = 'valid'))) / 1e6) AS BIGINT) AS lag_seconds
FROM classified GROUP BY 1
"""


def outage_run_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue lost in each recorded outage run.

    Each missing-value line stands for one lost minute, valued at the meter's mean daily
    tariff revenue / 1440.  Runs of meters without any valid reading get a null estimate.
    The per-meter loss table has one row per meter, so the join is cheap at any scale.
    """
    runs = quality.missing_value_runs(tables.meter_lines(spark, data_dir))
    loss = revenue.outage_revenue_loss(common.priced_totals(spark, data_dir)).select("meter_id", "loss_per_day")
    return runs.join(loss, "meter_id", "left").select(
        "meter_id",
        "source_file",
        "first_line_no",
        "n_lines",
        "first_ts",
        "last_ts",
        (F.col("n_lines") * F.col("loss_per_day") / F.lit(1440.0)).alias("est_loss"),
    )


OUTAGE_RUN_LOSS_SQL = "WITH " + sql_common.HOURLY + """,
m AS (
  SELECT DISTINCT ON (source_file, line_no) meter_id, source_file, line_no, line_ts
  FROM classified WHERE contains(line, '?')
),
g AS (
  SELECT *, line_no - dense_rank() OVER (PARTITION BY source_file ORDER BY line_no) AS grp FROM m
),
runs AS (
  SELECT meter_id, source_file, min(line_no) AS first_line_no, max(line_no) - min(line_no) + 1 AS n_lines,
         arg_min(line_ts, line_no) AS first_ts, arg_max(line_ts, line_no) AS last_ts
  FROM g GROUP BY meter_id, source_file, grp
),
loss AS (
  SELECT meter_id, sum(cost) / count(DISTINCT date) AS loss_per_day FROM priced_hours GROUP BY 1
)
SELECT r.meter_id, r.source_file, r.first_line_no, r.n_lines, r.first_ts, r.last_ts,
       r.n_lines * l.loss_per_day / 1440 AS est_loss
FROM runs r LEFT JOIN loss l USING (meter_id)
"""
