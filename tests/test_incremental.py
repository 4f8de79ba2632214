"""Incremental merges and streams: batch size, re-runs and restarts do not change results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import feed as feed_ops
from meterlytics.operators import rollups
from meterlytics.plans import merges, rollup_jobs
from meterlytics.plans.incremental import KeyedStore
from meterlytics.schema import METER_FEED_SCHEMA, METER_LINES_SCHEMA
from meterlytics.sources import tables
from tests.helpers import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _work():
    return tempfile.mkdtemp(prefix="meterlytics-test-")


def test_daily_merge_equals_batch_rollup_for_any_batching(spark, data_dirs):
    d = data_dirs["sf0.001"]
    lines = tables.meter_lines(spark, d)
    expected = rollup_jobs.rollup_daily(spark, d)
    cols = expected.columns
    for unit in ("month", "year"):
        got = merges.run_merge_late_files_daily(spark, lines, _work(), unit=unit)
        assert_same_rows(_rows(got.select(*cols)), _rows(expected))


def test_daily_merge_rerun_of_a_batch_counts_nothing_twice(spark, data_dirs):
    d = data_dirs["sf0.001"]
    lines = tables.meter_lines(spark, d)
    root = _work()
    batches = merges.staged_batches(spark, lines, "landed_at", "year", root, "source_file")
    assert len(batches) >= 2
    store = KeyedStore(spark, os.path.join(root, "daily"), ["meter_id", "date"], merges.DAILY_TOTALS_SCHEMA)
    merges.merge_daily_batch(store, 0, batches[0])
    merges.merge_daily_batch(store, 1, batches[1])
    # Batch 1 again, as after a failure between its write and the caller's bookkeeping.
    merges.merge_daily_batch(store, 1, batches[1])
    got = merges.run_merge_late_files_daily(spark, lines, root, unit="year")
    expected = rollup_jobs.rollup_daily(spark, d)
    assert_same_rows(_rows(got.select(*expected.columns)), _rows(expected))
    assert store.committed() >= {0, 1}


def test_feed_upsert_is_order_and_repeat_independent(spark, data_dirs):
    d = data_dirs["sf0.001"]
    feed = tables.meter_feed(spark, d)
    expected = _rows(feed_ops.latest_versions(feed))
    got = merges.run_upsert_feed_readings(spark, feed.unionByName(feed), _work(), unit="day")
    assert_same_rows(_rows(got.select("meter_id", "ts", "reading_id", "received_at", *got.columns[4:])), expected)


def test_feed_hourly_merge_applies_revisions_and_removals(spark):
    # Invented messages: one reading revised later, one later revised to nulls.
    t = dt.datetime(2024, 5, 1, 10, 0)
    rows = [
        (1, "F1", t, t + dt.timedelta(minutes=1), 1.0, 0.0, 230.0, 1.0, 1.0, 0.0, 0.0),
        (2, "F1", t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=2), 2.0, 0.0, 230.0, 1.0, 1.0, 0.0, 0.0),
        (3, "F1", t, t + dt.timedelta(days=1), 5.0, 0.0, 230.0, 1.0, 1.0, 0.0, 0.0),
        (4, "F1", t + dt.timedelta(minutes=1), t + dt.timedelta(days=2), None, None, None, None, None, None, None),
        (5, "F1", t + dt.timedelta(hours=3), t + dt.timedelta(days=2), None, None, None, None, None, None, None),
    ]
    feed = spark.createDataFrame(rows, METER_FEED_SCHEMA)
    got = merges.run_merge_feed_hourly(spark, feed, _work(), unit="day").collect()
    assert len(got) == 1
    assert (got[0].hour, got[0].n_readings, got[0].active_kw_sum) == (10, 1, 5.0)


def _middle_receipt(feed):
    times = sorted(r.received_at for r in feed.select("received_at").collect())
    return times[len(times) // 2]


def _stage(spark, feed, landing, n_files):
    """Write messages as ``n_files`` parquet files in received_at order."""
    ordered = feed.orderBy("received_at", "reading_id").collect()
    size = max(1, -(-len(ordered) // n_files))
    paths = []
    for i in range(0, len(ordered), size):
        path = os.path.join(landing, f"part-{i:08d}")
        spark.createDataFrame(ordered[i : i + size], METER_FEED_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    for k, p in enumerate(paths):
        for name in os.listdir(p):
            os.utime(os.path.join(p, name), (1_600_000_000 + k, 1_600_000_000 + k))
    return paths


@pytest.fixture(scope="module")
def small_feed(spark, data_dirs):
    feed = tables.meter_feed(spark, data_dirs["sf0.001"]).cache()
    yield feed
    feed.unpersist()


def test_ingest_stream_counts_every_file_once_across_restart(spark):
    from meterlytics.streaming.ingest_stream import ingested_readings, run_ingest_stream
    from tests.test_ingest import CASE_A

    landing, out = _work(), _work()
    files = {
        "meter_id=A/2024-02/readings_1.txt": CASE_A,
        "meter_id=A/2024-02/readings_2.txt": CASE_A[1:3] + ["01/02/2024;09:00:00;2;0;230;1;0;0;0\r"],
        "meter_id=B/2024-02/readings_3.txt": ["﻿01/02/2024;07:00:00;1;0;230;1;0;0;0", "01/02/2024;07:01:00;1;0;230;1;0;0;0"],
    }
    paths = []
    for rel, lines in files.items():
        path = os.path.join(landing, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        paths.append(path)
    for k, p in enumerate(paths):
        os.utime(p, (1_600_000_000 + k, 1_600_000_000 + k))
    first = paths[:2]
    hidden = os.path.join(landing, "_later")
    os.makedirs(hidden)
    os.rename(paths[2], os.path.join(hidden, "readings_3.txt"))
    run_ingest_stream(spark, landing, out, files_per_batch=1)
    assert ingested_readings(spark, out).count() == 6
    target = os.path.join(landing, "meter_id=B", "2024-02", "readings_3.txt")
    os.rename(os.path.join(hidden, "readings_3.txt"), target)
    os.utime(target, (1_600_000_010, 1_600_000_010))
    run_ingest_stream(spark, landing, out, files_per_batch=1)
    got = ingested_readings(spark, out).groupBy("meter_id").count().orderBy("meter_id").collect()
    # The byte-order mark makes B's first line bad, as in batch ingest.
    assert [(r.meter_id, r["count"]) for r in got] == [("A", 6), ("B", 1)]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(b.meter_id, b.line_no, b.reason) for b in bad] == [("B", 1, "date")]
    assert len(first) == 2


def test_compaction_changes_no_result_and_spares_the_old_batches(spark):
    schema = "id string, date date, value long"
    day = dt.date(2024, 1, 31)

    def rows(**values):
        return spark.createDataFrame([(k, day + dt.timedelta(days=len(k)), v) for k, v in values.items()], schema)

    root = _work()
    store = KeyedStore(spark, root, ["id", "date"], rows(a=1).schema)
    store.compact()
    store.write(0, rows(a=1, b=1, cc=1))
    store.write(1, rows(a=2), deleted=rows(b=1))
    before = sorted(_rows(store.current()))
    store.compact()
    assert sorted(_rows(store.current())) == before
    assert not any("/data/" in f for f in store.current().inputFiles())
    assert sorted(r.value for r in store.current(before=1).collect()) == [1, 1, 1]
    store.write(2, rows(b=5, cc=7))
    later = KeyedStore(spark, root, ["id", "date"], store.schema)
    assert {r.id: r.value for r in later.current().collect()} == {"a": 2, "b": 5, "cc": 7}
    assert [r.value for r in later.current(touched=rows(a=0)).collect()] == [2]
    later.compact()
    assert {r.id: r.value for r in later.current().collect()} == {"a": 2, "b": 5, "cc": 7}


def test_a_store_compacts_itself_after_some_batches(spark):
    rows, root = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1)], "id string, date date, value long"), _work()
    store = KeyedStore(spark, root, ["id", "date"], rows.schema, compact_after=3)
    snapshots = []
    for batch in range(7):
        store.write(batch, rows.withColumn("value", F.lit(batch).cast("long")))
        folder = os.path.join(root, "snapshots")
        snapshots.append({name.split("-")[1] for name in os.listdir(folder)} if os.path.isdir(folder) else set())
        assert [r.value for r in store.current().collect()] == [batch]
    assert snapshots == [set(), set(), {"2"}, {"2"}, {"2"}, {"2", "5"}, {"2", "5"}]


def _jobs(spark, group, run):
    """Rows of a run's result, and how many Spark jobs the run took."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        rows = _rows(run())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return rows, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def _revised_feed(spark, n_days):
    """Made-up messages: one reading revised every day, on some days to nulls, and a new one each day."""
    t, rows = dt.datetime(2024, 5, 1, 10, 0), []
    for day in range(n_days):
        value = None if day % 5 == 4 else float(day)
        rows.append((2 * day, "F1", t, t + dt.timedelta(days=day), *[value] * 7))
        rows.append((2 * day + 1, "F1", t + dt.timedelta(days=day, minutes=1), t + dt.timedelta(days=day, hours=1), *[1.0] * 7))
    return spark.createDataFrame(rows, METER_FEED_SCHEMA).coalesce(1)


def test_feed_batches_that_wait_are_merged_in_one_pass_that_stores_the_table_after_each(spark):
    n_days, root = 60, _work()
    feed = _revised_feed(spark, n_days)
    _, n_jobs = _jobs(spark, "hourly-merge", lambda: merges.run_merge_feed_hourly(spark, feed, root))
    assert n_jobs < n_days
    hourly = KeyedStore(spark, os.path.join(root, "hourly"), ["meter_id", "date", "hour"], merges.HOURLY_TOTALS_SCHEMA)
    for taken in (1, 5, 23):
        so_far = feed.filter(F.col("reading_id") < 2 * taken)
        expected = rollups.hourly_totals(feed_ops.complete(feed_ops.latest_versions(so_far)))
        got = hourly.current(before=taken)
        assert_same_rows(_rows(got), _rows(expected.select(*got.columns)))


def test_feed_upsert_of_many_waiting_batches_takes_few_jobs(spark):
    feed = _revised_feed(spark, 60)
    rows, n_jobs = _jobs(spark, "upsert", lambda: merges.run_upsert_feed_readings(spark, feed, _work()))
    assert n_jobs < 60
    assert_same_rows(rows, _rows(feed_ops.latest_versions(feed)))


def test_daily_merge_of_many_waiting_batches_takes_few_jobs_and_stores_each(spark):
    # Made-up export files: one lands each day, all with readings of the same day.
    start = dt.datetime(2024, 5, 1)
    rows = [("A", f"file-{n}", 1, start + dt.timedelta(days=n), f"01/04/2024;07:{n:02d}:00;1;0;230;1;1;0;0") for n in range(60)]
    root = _work()
    lines = spark.createDataFrame(rows, METER_LINES_SCHEMA).coalesce(1)
    got, n_jobs = _jobs(spark, "daily-merge", lambda: merges.run_merge_late_files_daily(spark, lines, root).select("n_readings"))
    assert got == [(60,)] and n_jobs < 60
    store = KeyedStore(spark, os.path.join(root, "daily"), ["meter_id", "date"], merges.DAILY_TOTALS_SCHEMA)
    assert [store.current(before=n).first().n_readings for n in (1, 7, 40)] == [1, 7, 40]


def _n_files(root):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(root) for name in names)


def test_files_of_a_feed_upsert_follow_the_months_not_the_batches(spark):
    root, feed = _work(), _revised_feed(spark, 60)
    got = merges.run_upsert_feed_readings(spark, feed, root)
    assert _n_files(root) < 20
    assert_same_rows(_rows(got), _rows(feed_ops.latest_versions(feed)))
    store = KeyedStore(spark, os.path.join(root, "readings"), ["meter_id", "ts"], merges.FEED_STORE_SCHEMA)
    assert store.committed() == set(range(60))
    so_far = feed_ops.latest_versions(feed.filter(F.col("reading_id") < 2 * 40))
    assert_same_rows(_rows(store.current(before=40).drop("date")), _rows(so_far))


def test_files_of_a_daily_merge_follow_the_months_not_the_batches(spark):
    # Made-up export files: one lands each day with a reading of that day; the second run sees the first ones again.
    start = dt.datetime(2024, 5, 1)
    days = [start + dt.timedelta(days=n) for n in range(60)]
    rows = [("A", f"file-{n}", 1, day, f"{day:%d/%m/%Y};07:00:00;1;0;230;1;1;0;0") for n, day in enumerate(days)]
    root, lines = _work(), spark.createDataFrame(rows, METER_LINES_SCHEMA).coalesce(1)
    merges.run_merge_late_files_daily(spark, lines.filter(F.col("landed_at") < days[45]), root)
    assert _n_files(root) < 20
    got = merges.run_merge_late_files_daily(spark, lines, root)
    assert sorted(_rows(got.select("date", "n_readings"))) == [(day.date(), 1) for day in days]


def test_a_repeated_batch_leaves_the_others_of_its_run(spark):
    rows = spark.createDataFrame([(n, "a", dt.date(2024, 1, 1), n) for n in range(4)], "batch int, id string, date date, value int")
    store = KeyedStore(spark, _work(), ["id", "date"], rows.drop("batch").schema)
    store.write_all(range(4), rows.withColumn("_deleted", F.lit(False)))
    store.write(3, rows.filter("batch = 3").drop("batch"))
    assert [store.current(before=n).first().value for n in (1, 2, 3, 4)] == [0, 1, 2, 3]
    assert [r.value for r in store.current().collect()] == [3]


def test_daily_merge_stores_no_copy_of_the_lines_and_takes_unnamed_files_once(spark):
    # Made-up lines, some without the name of their file.
    day = dt.datetime(2024, 5, 1)
    rows = [("A", name, n, day, f"01/04/2024;07:0{n}:00;1;0;230;1;1;0;0") for n, name in enumerate(["a", "a", None])]
    root, lines = _work(), spark.createDataFrame(rows, METER_LINES_SCHEMA).coalesce(1)
    for _ in range(2):
        assert _rows(merges.run_merge_late_files_daily(spark, lines, root).select("n_readings")) == [(3,)]
    folders = {folder for folder, _, names in os.walk(root) if any(name.endswith(".parquet") for name in names)}
    assert folders and all("line" not in spark.read.parquet(folder).columns for folder in folders)


def test_hourly_merge_reads_stored_rows_after_each_batch_in_one_deal(spark):
    root = _work()
    merges.run_merge_feed_hourly(spark, _revised_feed(spark, 6), root)
    readings = KeyedStore(spark, os.path.join(root, "readings"), ["meter_id", "ts"], merges.FEED_STORE_SCHEMA)
    after = readings.after_each(range(6), ["meter_id", "date"])
    # Each batch writes to the first day, which has two readings, and to its own, which has one.
    assert sorted(_rows(after.groupBy("batch").count())) == [(0, 2), *[(n, 3) for n in range(1, 6)]]
    assert after._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
