"""Jobs on small and awkward inputs, and incremental runs over data that lands later.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from meterlytics.functions import parsing
from meterlytics.operators import cleaning, registry
from meterlytics.plans import ingest_jobs, merges, report
from meterlytics.schema import METER_LINES_SCHEMA
from meterlytics.sources.text_lines import scan_lines


def _lines(spark, rows):
    """rows: (meter_id, source_file, landed day of May 2024, line)."""
    made = [(m, f, n, dt.datetime(2024, 5, day), line) for n, (m, f, day, line) in enumerate(rows)]
    return spark.createDataFrame(made, METER_LINES_SCHEMA)


def _line(day, hour="07", kw=1):
    return f"{day:02d}/04/2024;{hour}:00:00;{kw};0;230;1;1;0;0"


def _work():
    return tempfile.mkdtemp(prefix="meterlytics-test-")


def test_meter_ids_keep_leading_zeros_and_short_series_do_not_fail_the_report(spark):
    lines = _lines(spark, [("0042", "a", 1, _line(1)), ("0042", "a", 1, _line(2))])
    rows = report.run_energy_report(spark, lines, os.path.join(_work(), "out")).collect()
    assert [(r.meter_id, r.peak_weekday_kwh) for r in rows] == [("0042", None)]


def test_ingest_without_a_valid_line_gives_an_empty_table(spark):
    readings = ingest_jobs.run_ingest(spark, _lines(spark, [("A", "a", 1, "?;?")]), os.path.join(_work(), "out"))
    assert readings.count() == 0 and dict(readings.dtypes)["meter_id"] == "string"


def test_daily_merge_takes_files_that_land_later_whatever_their_date(spark):
    root = _work()
    rows = [("A", "first", 9, "?;?"), ("A", "second", 10, _line(1))]
    assert merges.run_merge_late_files_daily(spark, _lines(spark, rows), root).count() == 1
    rows += [("A", "earlier", 3, _line(2)), ("A", "same-day", 10, _line(1, "08"))]
    for _ in range(2):
        got = merges.run_merge_late_files_daily(spark, _lines(spark, rows), root).collect()
        assert sorted((r.date.day, r.n_readings) for r in got) == [(1, 2), (2, 1)]


def test_a_carriage_return_inside_the_first_fields_is_a_bad_date_or_time(spark):
    rows = [("A", "a", 1, _line(1).replace(";07", "\r;07")), ("A", "a", 1, _line(1).replace(":00;1;0", ":00\r;1;0"))]
    assert sorted(r.reason for r in cleaning.quarantine_bad_lines(_lines(spark, rows)).collect()) == [parsing.REASON_DATE, parsing.REASON_TIME]


def test_file_scan_decodes_the_folder_and_removes_one_carriage_return(spark):
    root = _work()
    folder = os.path.join(root, "meter_id=M 1+2", "2024-05")
    os.makedirs(folder)
    with open(os.path.join(folder, "readings_x.txt"), "w", newline="") as file:
        file.write("one\r\r\ntwo\r\n")
    got = scan_lines(spark, root).select("meter_id", "line").collect()
    assert sorted(map(tuple, got)) == [("M 1+2", "one\r"), ("M 1+2", "two")]


def test_regions_lose_all_white_space_around_them(spark):
    meters = spark.createDataFrame([("A", "\tNorth \n"), ("B", None)], "meter_id string, region string")
    assert dict(registry.normalised_regions(meters).collect()) == {"A": "north", "B": None}


def test_merges_read_only_the_months_that_a_batch_touches(spark):
    root = _work()
    merges.run_merge_late_files_daily(spark, _lines(spark, [("A", "first", 9, _line(1))]), root)
    store = merges.KeyedStore(spark, os.path.join(root, "daily"), ["meter_id", "date"], merges.DAILY_TOTALS_SCHEMA)
    touched = store.current().select("meter_id", "date")
    plan = store.current(touched=touched)._jdf.queryExecution().executedPlan().toString()
    assert "2024-04" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert store.current(touched=touched.filter(F.lit(False))).count() == 0
