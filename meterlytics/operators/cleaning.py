"""Cleaning and ingest of raw export lines.

Missing-value lines (any '?') and header lines are dropped; every other line is either a
valid reading or a bad line with the first rule it fails.  Classification is one
projection of built-in expressions, so it runs map-side with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.functions import parsing
from meterlytics.schema import MEASURES


class BadLineError(ValueError):
    """Raised in fail mode when an export line cannot be read."""


def drop_missing(lines: DataFrame) -> DataFrame:
    """Drop every line that contains the missing-value marker '?' anywhere."""
    return lines.filter(~parsing.is_missing(F.col("line")))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line holding the header text, wherever it is in a file."""
    return lines.filter(~parsing.is_header(F.col("line")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add line_class and line_ts (wall clock of fields 1-2 when valid) to each line."""
    line = F.col("line")
    return lines.select(
        "*",
        parsing.line_class(line).alias("line_class"),
        parsing.line_wall_clock(line).alias("line_ts"),
    )


def parsed_readings(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid readings with their source file and line number kept for lineage, and the columns in ``keep``."""
    values = parsing.reading_values(F.col("line"))
    return lines.filter(parsing.is_valid(F.col("line"))).select(
        *keep, "meter_id", "source_file", "line_no", *[values[c].alias(c) for c in ["ts", *MEASURES]]
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither missing nor header lines and cannot be read, with the reason."""
    line = F.col("line")
    bad = (
        ~F.coalesce(parsing.is_missing(line), F.lit(False))
        & ~F.coalesce(parsing.is_header(line), F.lit(False))
        & ~parsing.is_valid(line)
    )
    return lines.filter(bad).select(
        "meter_id", "source_file", "line_no", "line", parsing.bad_reason(line).alias("reason")
    )


def first_bad_line(lines: DataFrame):
    """The bad line with the smallest (source_file, line_no), or None.

    One aggregate over a pruned projection; only one row reaches the driver.
    """
    bad = quarantine_bad_lines(lines)
    row = bad.agg(F.min(F.struct("source_file", "line_no", "reason")).alias("first")).first()
    return None if row is None else row["first"]


def ingest_readings(lines: DataFrame, on_error: str = "drop", keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings from raw lines, with the lines' columns in ``keep`` before them.

    ``on_error='drop'`` sets bad lines aside (see :func:`quarantine_bad_lines`);
    ``on_error='fail'`` raises :class:`BadLineError` naming the first bad line.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    if on_error == "fail":
        first = first_bad_line(lines)
        if first is not None:
            raise BadLineError(
                f"bad line {first['source_file']}:{first['line_no']} ({first['reason']})"
            )
    return parsed_readings(lines, keep).select(*keep, "meter_id", "ts", *MEASURES)
