"""Text result folders: one folder per scalar metric, and the 52-week horizon as CSV lines.

Both are split into ``meter_id=<id>`` sub-folders, so a reader can pick one meter's file
without scanning the others.  Writers refuse to write into an existing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HORIZON_DATE_FORMAT = "dd/MM/yyyy"


def decimal_text(value: Column) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    fixed = value.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")
    return F.coalesce(trimmed, value.cast("string"))


def write_metric(values: DataFrame, out_dir: str) -> None:
    """Write (meter_id, value) as one decimal line per meter below ``out_dir``; null values are skipped."""
    (
        values.filter(F.col("value").isNotNull())
        .select("meter_id", decimal_text(F.col("value")).alias("value"))
        .repartition("meter_id")
        .write.partitionBy("meter_id")
        .mode("errorifexists")
        .text(out_dir)
    )


def read_metric(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read one metric folder back as (meter_id, value double); a folder without values has no rows."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("meter_id", T.StringType())])
    return spark.read.schema(schema).csv(out_dir).select("meter_id", F.col("value").try_cast("double").alias("value"))


def write_metrics(metrics: dict[str, DataFrame], out_dir: str) -> None:
    """Write each named (meter_id, value) frame to ``out_dir/<name>``."""
    for name, values in metrics.items():
        write_metric(values, os.path.join(out_dir, name))


def read_metrics(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """All metric folders read back as (metric, meter_id, value)."""
    frames = [read_metric(spark, os.path.join(out_dir, n)).select(F.lit(n).alias("metric"), "*") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_horizon(horizon: DataFrame, out_dir: str) -> None:
    """Write headerless ``week,day,kwh,dd/MM/yyyy`` lines per meter, in (week, day) order.

    Rows are hash-partitioned by meter and sorted inside each task, so each meter's
    lines land in one file in order; the sort satisfies the writer's own ordering on the
    partition column, so no second sort is added.
    """
    (
        horizon.select("meter_id", "week", "day", "forecast_kwh", "forecast_date")
        .repartition("meter_id")
        .sortWithinPartitions("meter_id", "week", "day")
        .write.partitionBy("meter_id")
        .mode("errorifexists")
        .option("header", "false")
        .option("dateFormat", HORIZON_DATE_FORMAT)
        .csv(out_dir)
    )


def read_horizon(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read horizon lines back with seq, each line's 1-based position in its meter's output."""
    schema = T.StructType(
        [
            T.StructField("week", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("forecast_kwh", T.DoubleType()),
            T.StructField("forecast_date", T.DateType()),
            T.StructField("meter_id", T.StringType()),
        ]
    )
    rows = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("dateFormat", HORIZON_DATE_FORMAT)
        .csv(out_dir)
        .select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    )
    w = Window.partitionBy("meter_id").orderBy("_file", "_pos")
    return rows.select(
        "meter_id", F.row_number().over(w).cast("int").alias("seq"), "week", "day", "forecast_kwh", "forecast_date"
    )
