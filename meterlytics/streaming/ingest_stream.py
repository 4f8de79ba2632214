"""Continuous ingest of export files landing below a folder.

Two streaming queries read the same landing folder: one appends typed readings to a
parquet table partitioned by meter_id, the other appends bad lines to a quarantine table.
Files are read as bytes and split on line feeds, so every byte of a line is kept (a
leading byte-order mark included) and each line keeps its 1-based number in its file;
an export file holds one meter and about one month, so one file fits in one task.
Both use Spark's file sink, whose commit log makes every file count exactly once across
stops and restarts; each query's checkpoint records the files already taken.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.functions import parsing
from meterlytics.schema import MEASURES, READINGS_SCHEMA
from meterlytics.sources.text_lines import meter_of_file


def split_file_lines(files: DataFrame) -> DataFrame:
    """(path, content) rows to one row per line: meter_id, source_file, line_no, line.

    A line ends at a line feed and loses one trailing carriage return; the empty piece
    after a file's final line feed is not a line.  The carriage return goes with the split,
    so that the many expressions that parse a line read a plain column.
    """
    parts = files.select(
        F.col("path").alias("source_file"),
        F.split(F.col("content").cast("string"), r"\r?\n|\r\z", -1).alias("_parts"),
    )
    exploded = parts.select(
        "source_file", F.size("_parts").alias("_n"), F.posexplode("_parts").alias("_pos", "_line")
    ).filter((F.col("_pos") < F.col("_n") - 1) | (F.col("_line") != ""))
    return exploded.select(
        meter_of_file(F.col("source_file")).alias("meter_id"),
        "source_file",
        (F.col("_pos") + 1).cast("long").alias("line_no"),
        F.col("_line").alias("line"),
    )


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Export-file lines as a stream, files taken oldest first."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
    return split_file_lines(files)


def run_ingest_stream(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Take every file now in ``landing`` (in batches) and append readings and bad lines."""
    lines = read_line_stream(spark, landing, files_per_batch)
    line = F.col("line")
    values = parsing.reading_values(line)
    readings = lines.filter(parsing.is_valid(line)).select(
        "meter_id", *[values[c].alias(c) for c in ["ts", *MEASURES]]
    )
    bad = (
        ~F.coalesce(parsing.is_missing(line), F.lit(False))
        & ~F.coalesce(parsing.is_header(line), F.lit(False))
        & ~parsing.is_valid(line)
    )
    quarantine = lines.filter(bad).select(
        "meter_id", "source_file", "line_no", "line", parsing.bad_reason(line).alias("reason")
    )
    queries = [
        readings.writeStream.format("parquet")
        .partitionBy("meter_id")
        .option("path", os.path.join(out_dir, "readings"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "readings"))
        .trigger(availableNow=True)
        .start(),
        quarantine.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "quarantine"))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine"))
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()


def ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings table written by the stream (committed files only)."""
    return spark.read.schema(READINGS_SCHEMA).parquet(os.path.join(out_dir, "readings")).select("meter_id", "ts", *MEASURES)
