"""Incremental jobs: stored tables kept current as export files and feed messages arrive.

Input is taken in batches (export files by landing time, feed messages by receipt time),
oldest first.  Each batch merges only the keys it touches into a :class:`KeyedStore` and
is recorded in the store's commit log; a committed batch is skipped on a re-run, and an
uncommitted one is recomputed from the batches before it, so nothing is counted twice.
All batches that wait are merged in one pass, which stores the table as it was after each.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics.operators import cleaning, rollups
from meterlytics.operators import feed as feed_ops
from meterlytics.plans import sql_common
from meterlytics.plans.incremental import KeyedStore, folder_names, path_exists
from meterlytics.schema import MEASURES
from meterlytics.session import fresh_work_dir
from meterlytics.sources import tables

BATCH_UNITS = ("day", "month", "year")

DAILY_TOTALS_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField("n_readings", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in rollups.SUM_COLUMNS[1:]]
    + [T.StructField("cost", T.DoubleType())]
)

HOURLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("n_readings", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in rollups.SUM_COLUMNS[1:]]
)

FEED_STORE_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)


def batch_key(ts: Column, unit: str) -> Column:
    """The batch a landing or receipt time belongs to: its day, month or year."""
    if unit not in BATCH_UNITS:
        raise ValueError(f"batch unit must be one of {BATCH_UNITS}")
    date = ts.cast("date")
    if unit == "day":
        return date
    if unit == "month":
        return F.trunc(date, "month")
    return F.trunc(date, "year")


def staged_places(spark: SparkSession, df: DataFrame, ts_col: str, unit: str, root: str, identity: str) -> list[tuple[str, str]]:
    """The run and key of an input table's batches, in the order in which these are taken.

    Rows whose ``identity`` (their file or message id) no earlier run has taken are written
    below ``root/_input/run=<n>`` with their batch key, and are taken oldest first.  Batches of
    earlier runs keep their places, so new data always follows, whatever its date.  A row's arrival
    never changes, so it is looked up among the taken rows of its own batch key only, in one join
    however many runs there were.  A run that broke off while writing is ignored: the list of
    its keys, below ``root/_keys``, is written last.
    """
    path, keys_path = os.path.join(root, "_input"), os.path.join(root, "_keys")
    runs = folder_names(spark, path, "run=")
    done = [n for n in runs if path_exists(spark, os.path.join(keys_path, n, "_SUCCESS"))]
    new = df.withColumn("_batch", F.coalesce(F.date_format(batch_key(F.col(ts_col), unit), "yyyy-MM-dd"), F.lit("undated")))
    if done:
        new = new.join(taken_rows(new, path, done, identity), ["_batch", identity], "left_anti")
    latest = f"run={len(runs):06d}"
    # Dealt by month, so that the files are as few as their size asks for, however many batches there are.
    monthly = new.select(*df.columns, "_batch", month_of("_batch").alias("_month")).hint("rebalance", "_month")
    monthly.write.partitionBy("_month").parquet(os.path.join(path, latest))
    written = spark.read.schema(staged_schema(df)).parquet(os.path.join(path, latest))
    written.select("_batch").distinct().coalesce(1).write.parquet(os.path.join(keys_path, latest))
    folders = [os.path.join(keys_path, run) for run in [*done, latest]]
    keys = spark.read.schema("_batch string, run string").option("basePath", keys_path).parquet(*folders)
    return sorted((r["run"], r["_batch"]) for r in keys.collect())


def month_of(key: str) -> Column:
    """The month of a batch key, by which staged rows are partitioned."""
    return F.substring(key, 1, len("yyyy-MM"))


def staged_schema(df: DataFrame) -> T.StructType:
    """An input table's columns as they are staged, with the batch key, its month and the run."""
    return T.StructType([*df.schema.fields, *[T.StructField(name, T.StringType()) for name in ("_batch", "_month", "run")]])


def staged_batches(spark: SparkSession, df: DataFrame, ts_col: str, unit: str, root: str, identity: str) -> list[DataFrame]:
    """The batches of an input table, in the order in which they are taken; each reads only its own run and month."""
    places = staged_places(spark, df, ts_col, unit, root, identity)
    staged = spark.read.schema(staged_schema(df)).parquet(os.path.join(root, "_input"))
    own = [(F.col("run") == run) & (F.col("_month") == month_of(F.lit(key))) & (F.col("_batch") == key) for run, key in places]
    return [staged.filter(rows).select(*df.columns) for rows in own]


def waiting_batches(
    spark: SparkSession, df: DataFrame, ts_col: str, unit: str, root: str, identity: str, done: set[int]
) -> tuple[list[int], DataFrame | None]:
    """The numbers of the batches that are not ``done``, and their rows in one frame with their number as ``batch``."""
    places = enumerate(staged_places(spark, df, ts_col, unit, root, identity))
    waiting = [(n, run, key) for n, (run, key) in places if n not in done]
    if not waiting:
        return [], None
    path = os.path.join(root, "_input")
    folders = [os.path.join(path, f"run={run}") for run in sorted({run for _, run, _ in waiting})]
    rows = spark.read.schema(staged_schema(df)).option("basePath", path).parquet(*folders)
    return [n for n, _, _ in waiting], rows.join(F.broadcast(_numbers(spark, waiting)), ["run", "_batch"]).select(*df.columns, "batch")


def waiting_files(
    spark: SparkSession, lines: DataFrame, unit: str, root: str, done: set[int]
) -> tuple[list[int], DataFrame | None]:
    """The numbers of the batches of export files that are not ``done``, and their lines in one frame with their number as ``batch``.

    Each run lists the files that no earlier run has taken below ``root/_files/run=<n>``, with their
    batch key.  Batches are taken oldest first, those of earlier runs before new ones.  Lines are read
    where they landed, not copied, so a file must stay there until its batch is committed.
    """
    path, schema = os.path.join(root, "_files"), "_batch string, source_file string, run string"
    runs = folder_names(spark, path, "run=")
    listed = [os.path.join(path, n) for n in runs if path_exists(spark, os.path.join(path, n, "_SUCCESS"))]
    keyed = lines.withColumn("_batch", F.coalesce(F.date_format(batch_key(F.col("landed_at"), unit), "yyyy-MM-dd"), F.lit("undated")))
    files = keyed.select("_batch", "source_file").distinct()
    if listed:
        taken = spark.read.schema(schema).option("basePath", path).parquet(*listed)
        same = (files["_batch"] == taken["_batch"]) & files["source_file"].eqNullSafe(taken["source_file"])
        files = files.join(taken, same, "left_anti")
    listed.append(os.path.join(path, f"run={len(runs):06d}"))
    files.write.parquet(listed[-1])
    taken = spark.read.schema(schema).option("basePath", path).parquet(*listed)
    places = sorted((r["run"], r["_batch"]) for r in taken.select("run", "_batch").distinct().collect())
    waiting = [(n, run, key) for n, (run, key) in enumerate(places) if n not in done]
    if not waiting:
        return [], None
    own = F.broadcast(taken.join(F.broadcast(_numbers(spark, waiting)), ["run", "_batch"]))
    same = (keyed["_batch"] == own["_batch"]) & keyed["source_file"].eqNullSafe(own["source_file"])
    return [n for n, _, _ in waiting], keyed.join(own, same).select(*[keyed[c] for c in lines.columns], own["batch"])


def _numbers(spark: SparkSession, waiting: list[tuple[int, str, str]]) -> DataFrame:
    """The number, run and key of batches; from Arrow, as a list of tuples would start Python on every core to read it."""
    columns = dict(zip(("batch", "run", "_batch"), zip(*waiting)))
    return spark.createDataFrame(pa.table(columns)).withColumn("batch", F.col("batch").cast("int"))


def taken_rows(new: DataFrame, path: str, runs: list[str], identity: str) -> DataFrame:
    """What earlier runs took in the batches of new rows: _batch, identity.  Other months are not read."""
    keys = [r["_batch"] for r in new.select("_batch").distinct().collect()]
    schema = T.StructType([new.schema[identity], *[T.StructField(name, T.StringType()) for name in ("_batch", "_month", "run")]])
    taken = new.sparkSession.read.schema(schema).parquet(path).filter(F.col("run").isin([n.removeprefix("run=") for n in runs]))
    months = sorted({key[: len("yyyy-MM")] for key in keys})
    return taken.filter(F.col("_month").isin(months) & F.col("_batch").isin(keys)).select("_batch", identity).distinct()


def merge_daily_batches(store: KeyedStore, batches: list[int], lines: DataFrame) -> None:
    """Merge batches of export files into the stored daily totals.

    Each batch's row of a meter-day is the sum over the files up to that batch.  ``lines`` name their ``batch``.
    """
    keys, cols = ["meter_id", "date"], rollups.SUM_COLUMNS + ["cost"]
    hours = rollups.hourly_totals(cleaning.ingest_readings(lines, keep=["batch"]), by=["batch"])
    totals = rollups.regroup(rollups.priced(hours), ["batch", *keys])
    old = store.current(before=batches[0], touched=totals.select(*keys)).withColumn("batch", F.lit(batches[0] - 1))
    so_far = Window.partitionBy(*keys).orderBy("batch")
    sums = old.unionByName(totals).select("batch", *keys, *[F.sum(c).over(so_far).alias(c) for c in cols])
    store.write_all(batches, sums.filter(F.col("batch") >= batches[0]).withColumn("_deleted", F.lit(False)))


def merge_daily_batch(store: KeyedStore, batch: int, lines: DataFrame) -> None:
    """Merge one batch of export files into the stored daily totals."""
    merge_daily_batches(store, [batch], lines.withColumn("batch", F.lit(batch)))


def run_merge_late_files_daily(spark: SparkSession, lines: DataFrame, root: str, unit: str = "day") -> DataFrame:
    """Take export files in landed_at batches and keep a stored daily rollup current."""
    store = KeyedStore(spark, os.path.join(root, "daily"), ["meter_id", "date"], DAILY_TOTALS_SCHEMA)
    batches, rows = waiting_files(spark, lines, unit, root, store.committed())
    if batches:
        merge_daily_batches(store, batches, rows)
    return stored_daily(store)


def stored_daily(store: KeyedStore) -> DataFrame:
    """The stored daily table in the published rollup_daily layout."""
    return rollups.finish(store.current(), ["meter_id", "date"])


def with_stored(store: KeyedStore, first: int, messages: DataFrame) -> DataFrame:
    """Messages and the stored readings that they touch, the latter as the batch before ``first``.

    All are dealt out by reading once, for what is asked of a reading in each batch and up to it.
    """
    incoming = messages.select("batch", *feed_ops.FEED_COLUMNS, F.col("ts").cast("date").alias("date"))
    old = store.current(before=first, touched=incoming.select("meter_id", "ts", "date"))
    return old.withColumn("batch", F.lit(first - 1)).unionByName(incoming).repartition("meter_id", "ts")


def upsert_feed_batches(store: KeyedStore, batches: list[int], messages: DataFrame) -> None:
    """Merge batches of feed messages into the stored readings.

    Each batch's row of a reading is its latest version up to that batch.  ``messages`` name their ``batch``.
    """
    versions = feed_ops.latest_versions(with_stored(store, batches[0], messages), by=["batch"])
    versions = versions.withColumn("date", F.col("ts").cast("date"))
    so_far = Window.partitionBy("meter_id", "ts").orderBy("batch")
    latest = F.max(F.struct("received_at", "reading_id", *MEASURES)).over(so_far)
    merged = versions.select("batch", "meter_id", "ts", "date", latest.alias("_latest")).filter(F.col("batch") >= batches[0])
    store.write_all(batches, merged.select("batch", "meter_id", "ts", "date", "_latest.*", F.lit(False).alias("_deleted")))


def run_upsert_feed_readings(spark: SparkSession, feed: DataFrame, root: str, unit: str = "day") -> DataFrame:
    """Take feed messages in received_at batches and merge them into a stored readings table."""
    store = KeyedStore(spark, os.path.join(root, "readings"), ["meter_id", "ts"], FEED_STORE_SCHEMA)
    batches, rows = waiting_batches(spark, feed, "received_at", unit, root, "reading_id", store.committed())
    if batches:
        upsert_feed_batches(store, batches, rows)
    return store.current().drop("date")


def merge_feed_hourly_batches(readings: KeyedStore, hourly: KeyedStore, batches: list[int], messages: DataFrame) -> None:
    """Upsert batches of messages, then recompute every meter-hour that each of them touched, as it was after that batch."""
    waiting = [n for n in batches if n not in readings.committed()]
    if waiting:
        upsert_feed_batches(readings, waiting, messages.filter(F.col("batch") >= waiting[0]))
    after = readings.after_each(batches, ["meter_id", "date", "hour"], hour=F.hour("ts").cast("int"))
    counted = ~F.col("_deleted") & feed_ops.is_complete()
    in_hours = after.select("batch", "meter_id", "ts", *[F.when(counted, F.col(m)).alias(m) for m in MEASURES])
    totals = rollups.hourly_totals(in_hours, by=["batch"], counted=MEASURES[0])
    # An hour that is left without a reading is removed.
    hourly.write_all(batches, totals.withColumn("_deleted", F.col("n_readings") == 0))


def run_merge_feed_hourly(spark: SparkSession, feed: DataFrame, root: str, unit: str = "day") -> DataFrame:
    """Take feed messages in received_at batches and keep a stored hourly rollup current."""
    readings = KeyedStore(spark, os.path.join(root, "readings"), ["meter_id", "ts"], FEED_STORE_SCHEMA)
    hourly = KeyedStore(spark, os.path.join(root, "hourly"), ["meter_id", "date", "hour"], HOURLY_TOTALS_SCHEMA)
    batches, rows = waiting_batches(spark, feed, "received_at", unit, root, "reading_id", hourly.committed())
    if batches:
        merge_feed_hourly_batches(readings, hourly, batches, rows)
    return rollups.finish(hourly.current(), ["meter_id", "date", "hour"])


def merge_late_files_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rollup after taking the folder's export files in daily landing batches."""
    root = fresh_work_dir(spark, "merge_late_files_daily")
    return run_merge_late_files_daily(spark, tables.meter_lines(spark, data_dir), root, unit="day")


def upsert_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current feed readings after taking the folder's messages in daily receipt batches."""
    root = fresh_work_dir(spark, "upsert_feed_readings")
    return run_upsert_feed_readings(spark, tables.meter_feed(spark, data_dir), root, unit="day")


def merge_feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly feed rollup after taking the folder's messages in daily receipt batches."""
    root = fresh_work_dir(spark, "merge_feed_hourly")
    return run_merge_feed_hourly(spark, tables.meter_feed(spark, data_dir), root, unit="day")


UPSERT_FEED_READINGS_SQL = "WITH " + sql_common.LATEST_FEED + """
SELECT meter_id, ts, reading_id, received_at, active_kw, reactive_kvar, voltage_v, intensity_a,
       sub1_wh, sub2_wh, sub3_wh
FROM latest_feed
"""

MERGE_FEED_HOURLY_SQL = "WITH " + sql_common.LATEST_FEED + """
SELECT meter_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_readings,
       sum(active_kw) AS active_kw_sum, sum(reactive_kvar) AS reactive_kvar_sum,
       avg(voltage_v) AS voltage_v, avg(intensity_a) AS intensity_a,
       sum(sub1_wh) AS sub1_wh, sum(sub2_wh) AS sub2_wh, sum(sub3_wh) AS sub3_wh,
       sum(active_kw) * 1000 / 60 AS energy_wh, sum(sub1_wh) + sum(sub2_wh) + sum(sub3_wh) AS metered_wh
FROM latest_feed
WHERE active_kw IS NOT NULL AND reactive_kvar IS NOT NULL AND voltage_v IS NOT NULL
  AND intensity_a IS NOT NULL AND sub1_wh IS NOT NULL AND sub2_wh IS NOT NULL AND sub3_wh IS NOT NULL
GROUP BY 1, 2, 3
"""
