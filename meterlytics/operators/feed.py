"""Operators over the pushed feed: message versions, redeliveries, lateness and gaps.

Feed messages arrive at least once, so one (meter_id, ts) reading may have several
messages.  Every grouping here is keyed by (meter_id, ts) or (meter_id, date), which
keeps a meter that sends a large share of all messages spread over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.functions import calendar
from meterlytics.schema import DEFAULT_LATENESS_S, MEASURES

FEED_COLUMNS = ["reading_id", "meter_id", "ts", "received_at", *MEASURES]


def latest_versions(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (meter_id, ts): the message with the greatest (received_at, reading_id).

    ``max_by`` is a partial aggregate, so redeliveries collapse map-side before the
    shuffle.  The result is a pure function of the set of messages: any batching or
    order, and any repeat of the same messages, gives the same table.  ``by`` names columns
    whose values are taken apart, such as the batch.
    """
    order = F.struct("received_at", "reading_id")
    payload = F.struct(*[c for c in FEED_COLUMNS if c not in ("meter_id", "ts")])
    latest = feed.groupBy("meter_id", "ts", *by).agg(F.max_by(payload, order).alias("m"))
    return latest.select(*by, "meter_id", "ts", "m.reading_id", "m.received_at", *[f"m.{c}" for c in MEASURES])


def first_versions(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (meter_id, ts): the first message received (ties: smaller reading_id), apart by the columns in ``by``."""
    order = F.struct("received_at", "reading_id")
    payload = F.struct(*[c for c in FEED_COLUMNS if c not in ("meter_id", "ts")])
    first = feed.groupBy("meter_id", "ts", *by).agg(F.min_by(payload, order).alias("m"))
    return first.select(*by, "m.reading_id", "meter_id", "ts", "m.received_at", *[f"m.{c}" for c in MEASURES])


def is_complete() -> Column:
    """All seven measures of a reading are present."""
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cond


def complete(readings: DataFrame) -> DataFrame:
    """Readings whose seven measures are all present."""
    return readings.filter(is_complete())


def redeliveries(feed: DataFrame) -> DataFrame:
    """Per meter: messages, distinct readings, identical repeats and revisions.

    Each message is compared with the previous message of the same (meter_id, ts), in
    (received_at, reading_id) order; nulls compare equal to nulls.  The window partitions
    are single readings, a handful of messages each.
    """
    w = Window.partitionBy("meter_id", "ts").orderBy("received_at", "reading_id")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.lag(m).over(w))
    first = F.row_number().over(w) == 1
    flagged = feed.select("meter_id", first.alias("is_first"), same.alias("is_same"))
    return flagged.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("is_first").cast("long")).alias("n_readings"),
        F.sum((~F.col("is_first") & F.col("is_same")).cast("long")).alias("n_repeats"),
        F.sum((~F.col("is_first") & ~F.col("is_same")).cast("long")).alias("n_revisions"),
    )


def is_late(ts: str = "ts", received_at: str = "received_at", lateness_s: int = DEFAULT_LATENESS_S):
    """Received after the end of the reading's clock hour plus the lateness limit."""
    limit = calendar.hour_end_micros(F.col(ts)) + F.lit(int(lateness_s) * calendar.US_PER_SECOND)
    return calendar.epoch_micros(F.col(received_at)) > limit


def delay_seconds(ts: str = "ts", received_at: str = "received_at"):
    """received_at - ts in seconds, with fractions."""
    return calendar.seconds_between(F.col(ts), F.col(received_at))


def lateness_report(feed: DataFrame, lateness_s: int = DEFAULT_LATENESS_S) -> DataFrame:
    """Per meter and reading date: messages, late messages, max and mean delay."""
    rows = feed.select(
        "meter_id",
        F.col("ts").cast("date").alias("date"),
        is_late(lateness_s=lateness_s).alias("late"),
        delay_seconds().alias("delay_s"),
    )
    return rows.groupBy("meter_id", "date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("late").cast("long")).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
        F.avg("delay_s").alias("mean_delay_s"),
    )


def gaps(readings: DataFrame) -> DataFrame:
    """Stretches of one or more whole minutes with no reading, per meter.

    Consecutive distinct ts more than 60 s apart bound a gap.  A window partitioned by
    (meter_id, date) finds the gaps inside a day.  Only these and each day's first ts reach
    the window per meter, which adds the gaps across midnight.
    """
    times = readings.select("meter_id", "ts").distinct().withColumn("date", F.col("ts").cast("date"))
    day = Window.partitionBy("meter_id", "date")
    framed = times.select(
        "meter_id",
        "ts",
        F.lag("ts").over(day.orderBy("ts")).alias("before"),
        F.max("ts").over(day).alias("day_last"),
    )
    apart = calendar.epoch_micros(F.col("ts")) - calendar.epoch_micros(F.col("before")) > F.lit(calendar.US_PER_MINUTE)
    earlier_day = F.lag("day_last").over(Window.partitionBy("meter_id").orderBy("ts"))
    bounds = framed.filter(F.col("before").isNull() | apart).withColumn("before", F.coalesce("before", earlier_day))
    one_minute = F.expr("INTERVAL 1 MINUTE")
    found = bounds.filter(apart).withColumnRenamed("ts", "after").select(
        "meter_id",
        (F.col("before") + one_minute).alias("gap_start"),
        (F.col("after") - one_minute).alias("gap_end"),
    )
    span = calendar.epoch_micros(F.col("gap_end")) - calendar.epoch_micros(F.col("gap_start"))
    return found.withColumn(
        "n_minutes", (F.floor(span / F.lit(calendar.US_PER_MINUTE)) + F.lit(1)).cast("long")
    )
