"""Which minutes and meters reported, kept as small summaries that late data is added to.

A summary holds what its part of the input showed, and two of them combine without the readings:
minutes as bits, meters as a distinct-count sketch.  New files and messages are summarised alone
and merged into the stored rows of the dates they touch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.operators import cleaning
from meterlytics.plans import merges, sql_common
from meterlytics.plans.incremental import KeyedStore
from meterlytics.session import fresh_work_dir
from meterlytics.sources import tables

HOURS = 24

#: Days of a window that counts reporting meters, the last one included.
WINDOW_DAYS = 30

#: Binary logarithm of a sketch's size: counts are within 2 percent, and up to some thousands nearly exact.
SKETCH_SIZE = 14

MINUTES_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.StringType()), T.StructField("date", T.DateType()), T.StructField("minutes", T.ArrayType(T.LongType()))]
)
METERS_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("meters", T.BinaryType())])


def minute_bits(readings: DataFrame) -> DataFrame:
    """The minutes with a reading per meter and date: 24 numbers, one bit for each minute of an hour."""
    bit, hour = F.expr("shiftleft(1L, minute(ts))"), F.hour("ts")
    hours = [F.coalesce(F.bit_or(F.when(hour == h, bit)), F.lit(0).cast("long")) for h in range(HOURS)]
    return readings.groupBy("meter_id", F.col("ts").cast("date").alias("date")).agg(F.array(*hours).alias("minutes"))


def joint_minutes() -> Column:
    """The minutes of several summaries of one meter and date."""
    return F.array(*(F.bit_or(F.col("minutes")[h]) for h in range(HOURS))).alias("minutes")


def meter_sketches(readings: DataFrame) -> DataFrame:
    """A sketch per date of the meters that reported on it.

    A meter's readings of a date become one row first: sketches of many dates are built from sorted
    rows, and sorting all readings takes memory that grows with them.
    """
    reported = readings.select(F.col("ts").cast("date").alias("date"), "meter_id").distinct()
    return reported.groupBy("date").agg(F.hll_sketch_agg("meter_id", SKETCH_SIZE).alias("meters"))


def joint_meters() -> Column:
    """The meters of several sketches."""
    return F.hll_union_agg("meters").alias("meters")


def merge_summaries(
    lines: DataFrame, feed: DataFrame, root: str, schema: T.StructType, summarise: Callable[[DataFrame], DataFrame], joint: Column, unit: str
) -> DataFrame:
    """Summarise what files and messages have come since the last run, merge it into the stores, and return all rows.

    Each channel has its own store below ``root``, as its batches are numbered by themselves.
    """
    spark, keys = lines.sparkSession, [f.name for f in schema.fields[:-1]]
    channels = {"file": (lines, "landed_at", "source_file", cleaning.ingest_readings), "feed": (feed, "received_at", "reading_id", lambda df: df)}
    stored = []
    for name, (table, arrival, identity, readings) in channels.items():
        folder = os.path.join(root, name)
        store = KeyedStore(spark, folder, keys, schema)
        for n, batch in enumerate(merges.staged_batches(spark, table, arrival, unit, folder, identity)):
            if n not in store.committed():
                summary = os.path.join(folder, "_summaries", f"batch={n}")
                summarise(readings(batch)).write.mode("overwrite").parquet(summary)  # a batch that broke off is repeated
                new = spark.read.schema(schema).parquet(summary)
                old = store.current(before=n, touched=new.select(keys))
                store.write(n, old.unionByName(new).groupBy(*keys).agg(joint))
        stored.append(store.current())
    return stored[0].unionByName(stored[1]).groupBy(*keys).agg(joint)


def run_minute_presence(lines: DataFrame, feed: DataFrame, root: str, unit: str = "day") -> DataFrame:
    """Keep the minutes with a reading current below ``root``: meter_id, date, n_minutes, minutes."""
    rows = merge_summaries(lines, feed, root, MINUTES_SCHEMA, minute_bits, joint_minutes(), unit)
    n_minutes = F.aggregate("minutes", F.lit(0).cast("long"), lambda total, bits: total + F.bit_count(bits))
    return rows.select("meter_id", "date", n_minutes.alias("n_minutes"), "minutes")


def run_rolling_meters(lines: DataFrame, feed: DataFrame, root: str, unit: str = "day", days: int = WINDOW_DAYS) -> DataFrame:
    """Keep a sketch of each date's meters below ``root``, and estimate how many reported in the days up to each date.

    A date's sketch goes to every window that holds the date; windows that end on a date without
    readings are left out.
    """
    dates = merge_summaries(lines, feed, root, METERS_SCHEMA, meter_sketches, joint_meters(), unit)
    ends = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    windows = dates.select("date", "meters", ends.alias("end")).groupBy(F.col("end").alias("date"))
    counted = windows.agg(F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("n_meters"), F.max(F.col("date") == F.col("end")).alias("reports"))
    return counted.filter("reports").select("date", "n_meters")


def minute_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which minutes of each meter and date have a reading, taking all history by year of arrival."""
    lines, feed = tables.meter_lines(spark, data_dir), tables.meter_feed(spark, data_dir)
    return run_minute_presence(lines, feed, fresh_work_dir(spark, "minutes"), unit="year")


def rolling_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many meters reported in the 30 days up to each date, taking all history by year of arrival."""
    lines, feed = tables.meter_lines(spark, data_dir), tables.meter_feed(spark, data_dir)
    return run_rolling_meters(lines, feed, fresh_work_dir(spark, "meters"), unit="year")


MINUTE_PRESENCE_SQL = "WITH " + sql_common.READINGS + """,
minutes AS (
  SELECT DISTINCT meter_id, CAST(ts AS DATE) AS date, hour(ts) AS hour, minute(ts) AS minute
  FROM (SELECT meter_id, ts FROM readings UNION ALL SELECT meter_id, ts FROM meter_feed)
)
SELECT meter_id, date, count(*) AS n_minutes,
       [CAST(coalesce(list_sum(list_transform(list_filter(list(hour * 60 + minute), lambda m: m // 60 = h), lambda m: 1::BIGINT << (m % 60))), 0) AS BIGINT)
        FOR h IN range(0, 24)] AS minutes
FROM minutes GROUP BY 1, 2
"""
