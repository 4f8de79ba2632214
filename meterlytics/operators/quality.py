"""Data-quality reports over raw export lines.

All of them classify lines with the ingest rules and aggregate by a key that spreads a
hot meter (file, meter-day or meter-ts), with partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import calendar, parsing
from meterlytics.operators import cleaning
from meterlytics.schema import MEASURES


def meter_coverage(lines: DataFrame) -> DataFrame:
    """Per meter: first and last reading, readings, distinct times, days and files.

    The first copy of each time is marked, which makes distinct times a plain sum.  Only the
    rows per file and day, far fewer than readings, go through the distinct counts.
    """
    copies = Window.partitionBy("meter_id", "ts").orderBy("source_file")
    r = cleaning.parsed_readings(lines).select(
        "meter_id", "source_file", "ts", (F.row_number().over(copies) == 1).cast("long").alias("first_copy")
    )
    days = r.groupBy("meter_id", "source_file", F.col("ts").cast("date").alias("date")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("first_copy").alias("n_distinct_ts"),
    )
    return days.groupBy("meter_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_distinct_ts").alias("n_distinct_ts"),
        F.countDistinct("date").alias("n_days"),
        F.countDistinct("source_file").alias("n_files"),
    )


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Valid and missing-value lines with their date; other lines say nothing about a day."""
    c = cleaning.classify_lines(lines)
    valid = F.col("line_class") == parsing.VALID
    missing = (F.col("line_class") == parsing.MISSING) & F.col("line_ts").isNotNull()
    return c.filter(valid | missing).select(
        "meter_id", F.col("line_ts").cast("date").alias("date"), "line_ts", valid.alias("valid")
    )


def daily_completeness(lines: DataFrame) -> DataFrame:
    """Per meter and day: valid readings, distinct minutes among them, missing-value lines.

    A missing-value line belongs to the date of its own fields 1-2 when those are valid.
    """
    minute = F.floor(calendar.epoch_micros(F.col("line_ts")) / F.lit(calendar.US_PER_MINUTE))
    rows = _dated_lines(lines).withColumn("minute", F.when(F.col("valid"), minute))
    return rows.groupBy("meter_id", "date").agg(
        F.sum(F.col("valid").cast("long")).alias("n_readings"),
        F.countDistinct("minute").alias("n_minutes"),
        F.sum((~F.col("valid")).cast("long")).alias("n_missing"),
    )


def daily_outages(lines: DataFrame) -> DataFrame:
    """Per meter and day: whether it has missing-value lines and no valid reading."""
    return _dated_lines(lines).groupBy("meter_id", "date").agg((~F.bool_or("valid")).alias("whole_day_outage"))


def duplicate_readings(lines: DataFrame) -> DataFrame:
    """Readings that occur more than once per (meter_id, ts), with versions and files.

    Single readings, nearly all of them, are dropped before the distinct counts.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("meter_id", "ts"))
    repeated = cleaning.parsed_readings(lines).withColumn("n_copies", copies).filter(F.col("n_copies") >= 2)
    return repeated.groupBy("meter_id", "ts").agg(
        F.max("n_copies").alias("n_copies"),
        F.countDistinct(*MEASURES).alias("n_versions"),
        F.countDistinct("source_file").alias("n_files"),
    )


def missing_value_runs(lines: DataFrame) -> DataFrame:
    """Runs of consecutive missing-value lines per file, the outages a meter recorded.

    Each missing line emits itself and a marker on each neighbouring line number; one
    aggregation by (source_file, line_no), which spreads evenly whatever the size of a
    file, then shows which lines start or end a run.  Only those boundary lines are
    ordered per file to pair each start with its end.  Copies of a line count once.
    """
    missing = lines.filter(F.coalesce(parsing.is_missing(F.col("line")), F.lit(False))).select(
        "meter_id", "source_file", "line_no", parsing.line_wall_clock(F.col("line")).alias("line_ts")
    )
    marks = F.array(
        F.struct(F.col("line_no").alias("at"), F.lit(0).alias("kind")),
        F.struct((F.col("line_no") + 1).alias("at"), F.lit(1).alias("kind")),
        F.struct((F.col("line_no") - 1).alias("at"), F.lit(2).alias("kind")),
    )
    events = missing.select("meter_id", "source_file", "line_ts", F.inline(marks))
    is_self = F.col("kind") == 0
    lines_at = events.groupBy("source_file", F.col("at").alias("line_no")).agg(
        F.max(F.when(is_self, F.col("meter_id"))).alias("meter_id"),
        F.max(F.when(is_self, F.col("line_ts"))).alias("line_ts"),
        F.max(is_self.cast("int")).alias("is_missing"),
        F.max((F.col("kind") == 1).cast("int")).alias("after_missing"),
        F.max((F.col("kind") == 2).cast("int")).alias("before_missing"),
    ).filter(F.col("is_missing") == 1)
    # Boundary lines only (a run's first and last line); the end of a run is the start
    # itself or the next boundary line of the same file.
    is_start = F.col("after_missing") == 0
    is_end = F.col("before_missing") == 0
    bounds = lines_at.filter(is_start | is_end)
    w = Window.partitionBy("source_file").orderBy("line_no")
    paired = bounds.select(
        "meter_id", "source_file", "line_no", "line_ts", is_start.alias("is_start"), is_end.alias("is_end"),
        F.lead("line_no").over(w).alias("next_line_no"), F.lead("line_ts").over(w).alias("next_ts"),
    ).filter(F.col("is_start"))
    last_line_no = F.when(F.col("is_end"), F.col("line_no")).otherwise(F.col("next_line_no"))
    return paired.select(
        "meter_id",
        "source_file",
        F.col("line_no").alias("first_line_no"),
        last_line_no.alias("last_line_no"),
        (last_line_no - F.col("line_no") + 1).alias("n_lines"),
        F.col("line_ts").alias("first_ts"),
        F.when(F.col("is_end"), F.col("line_ts")).otherwise(F.col("next_ts")).alias("last_ts"),
    )


def file_quality_report(lines: DataFrame) -> DataFrame:
    """Per export file: line classes, period covered and landing lag."""
    c = cleaning.classify_lines(lines)
    cls = F.col("line_class")
    valid_ts = F.when(cls == parsing.VALID, F.col("line_ts"))

    def count_of(name: str):
        return F.sum((cls == name).cast("long"))

    agg = c.groupBy("source_file").agg(
        F.first("meter_id").alias("meter_id"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        count_of(parsing.MISSING).alias("n_missing"),
        count_of(parsing.HEADER).alias("n_header"),
        count_of(parsing.BAD).alias("n_bad"),
        count_of(parsing.VALID).alias("n_valid"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )
    lag_us = calendar.epoch_micros(F.col("landed_at")) - calendar.epoch_micros(F.col("last_ts"))
    return agg.withColumn(
        "lag_seconds", F.floor(lag_us / F.lit(calendar.US_PER_SECOND)).cast("long")
    ).select(
        "source_file", "meter_id", "landed_at", "n_lines", "n_missing", "n_header", "n_bad", "n_valid",
        "first_ts", "last_ts", "lag_seconds",
    )
