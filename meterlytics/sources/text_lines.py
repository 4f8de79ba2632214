"""Raw meter export files read as lines.

Files sit below one root as ``meter_id=<id>/<yyyy-mm>/readings_<token>.txt``.  Each line
keeps its text as written, except that a Windows line end loses its carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

METER_FOLDER_PATTERN = r"meter_id=([^/]+)/"


def meter_of_file(path: Column) -> Column:
    """The meter that a file URI's ``meter_id=`` folder names, with its percent-encoding undone."""
    encoded = F.regexp_extract(path, METER_FOLDER_PATTERN, 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``, as (meter_id, line, source_file).

    Only a line feed ends a line, so a stray carriage return inside a line stays part of
    it; one trailing carriage return is removed.  Blank and repeated lines are kept.
    Large files split across tasks like any text input.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("wholetext", "false")
        .text(root)
    )
    path = F.col("_metadata.file_path")
    return raw.select(
        meter_of_file(path).alias("meter_id"),
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"),
        path.alias("source_file"),
    )
