"""Stored presence summaries: late data in any batches gives what all data gives at once."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import cleaning
from meterlytics.plans import merges, presence_jobs
from meterlytics.sources import tables


def _inputs(spark, data_dir):
    return tables.meter_lines(spark, data_dir), tables.meter_feed(spark, data_dir)


def test_minutes_of_two_runs_equal_those_of_one(spark, data_dirs, tmp_path):
    lines, feed = _inputs(spark, data_dirs["sf0.001"])
    cut = F.lit("2023-01-01").cast("timestamp_ntz")
    presence_jobs.run_minute_presence(lines.filter(F.col("landed_at") > cut), feed.filter(F.col("received_at") < cut), str(tmp_path / "a"), unit="year")
    late = presence_jobs.run_minute_presence(lines, feed, str(tmp_path / "a"), unit="year").collect()
    whole = presence_jobs.minute_bits(cleaning.ingest_readings(lines).select("meter_id", "ts").unionByName(feed.select("meter_id", "ts"))).collect()
    assert sorted((r.meter_id, r.date, r.minutes) for r in late) == sorted(map(tuple, whole))
    assert all(r.n_minutes == sum(bits.bit_count() for bits in r.minutes) for r in late)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_counts_are_near_the_exact_ones(spark, data_dirs, dataset):
    lines, feed = _inputs(spark, data_dirs[dataset])
    readings = cleaning.ingest_readings(lines).select("meter_id", "ts").unionByName(feed.select("meter_id", "ts"))
    meters = defaultdict(set)
    for r in readings.select("meter_id", F.to_date("ts").alias("date")).distinct().collect():
        meters[r.date].add(r.meter_id)
    got = dict(presence_jobs.rolling_reporting_meters(spark, data_dirs[dataset]).collect())
    assert got.keys() == meters.keys()
    for date, n in got.items():
        exact = len(set().union(*(meters.get(date - timedelta(days=k), set()) for k in range(30))))
        assert abs(n - exact) <= max(1, 0.05 * exact)


def test_many_meters_count_once_over_days_and_channels(spark):
    days = spark.range(200_000).select((F.col("id") % 60_000).cast("string").alias("meter_id"), F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 7))").alias("ts"))
    union = presence_jobs.meter_sketches(days).agg(presence_jobs.joint_meters())
    assert union.select(F.hll_sketch_estimate("meters")).first()[0] == pytest.approx(60_000, rel=0.03)


def test_sketches_are_built_from_one_row_for_each_meter_and_date(spark):
    readings = spark.range(600).selectExpr("string(id % 2) AS meter_id", "timestamp_ntz'2024-01-01' AS ts")
    sketches = presence_jobs.meter_sketches(readings)
    assert sketches._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
    assert sketches.select(F.hll_sketch_estimate("meters")).collect() == [(2,)]


def test_earlier_runs_are_looked_up_in_one_join_on_the_same_dates(spark, data_dirs, tmp_path, monkeypatch):
    lines, _ = _inputs(spark, data_dirs["sf0.001"])
    root, plans = str(tmp_path), []
    for year in (2021, 2022, 2023):
        merges.staged_batches(spark, lines.filter(F.year("landed_at") == year), "landed_at", "year", root, "source_file")
    taken = merges.taken_rows

    def recorded(*args):
        plans.append(taken(*args))
        return plans[-1]

    monkeypatch.setattr(merges, "taken_rows", recorded)
    batches = merges.staged_batches(spark, lines.filter(F.year("landed_at") >= 2023), "landed_at", "year", root, "source_file")
    (plan,) = plans
    assert {r["_batch"] for r in plan.select("_batch").distinct().collect()} == {"2023-01-01"}
    assert plan._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
    assert sum(b.count() for b in batches) == lines.count()
