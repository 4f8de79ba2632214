"""Cleaning and ingest of raw export lines (missing values, headers, bad lines)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlytics.functions import parsing
from meterlytics.operators import cleaning, features
from meterlytics.streaming.ingest_stream import split_file_lines
from tests.builders import lines_frame

CASE_A = [
    "Date;Time;Global_active_power;Global_reactive_power;V;I;S1;S2;S3",
    "01/02/2024;07:00:00;1.5;0.25;230;6;1;2;3",
    "1/2/2024;07:01:00;3.0;0.5;240;12;4;5;6",
    "01/02/2024;07:02:00;4.5;0.75;250;18;7;8;9;extra",
    "01/02/2024;07:03:00;?;?;?;?;?;?;",
    "01/02/2024;07:04:00;1.5;0.25;230;6;1;2;3;why?",
    "Date;Time;Global_active_power;Global_reactive_power;V;I;S1;S2;S3",
]

BAD_LINES = [
    ("", "fields"),
    ("01/02/2024;07:05:00;1.5;0.25", "fields"),
    ("01/02/2024;07:06:00;abc;0.25;230;6;1;2;3", "number"),
    ("01/02/2024;07:07:00;1.5;0.25;230;6;1;2;", "number"),
    ("31/02/2024;07:08:00;1.5;0.25;230;6;1;2;3", "date"),
    ("31/04/2023;07:08:00;1.5;0.25;230;6;1;2;3", "date"),
    ("01/02/2024;07:09;1.5;0.25;230;6;1;2;3", "time"),
    ("01/02/2024;24:00:00;1.5;0.25;230;6;1;2;3", "time"),
    ("01/02/2024;07:10:60;1.5;0.25;230;6;1;2;3", "time"),
    ("01/02/2024;07:11:00;1,234;0.25;230;6;1;2;3", "number"),
    ("01/02/2024;07:12:00;NaN;0.25;230;6;1;2;3", "number"),
    ("01/02/2024;07:13:00;Infinity;0.25;230;6;1;2;3", "number"),
    ("﻿01/02/2024;07:14:00;1.5;0.25;230;6;1;2;3", "date"),
    ("date;time;global_active_power;global_reactive_power;v;i;s1;s2;s3", "date"),
    ("\x00\x00\x00\x00", "fields"),
]


def test_case_a_keeps_three_readings(spark):
    out = cleaning.ingest_readings(lines_frame(spark, CASE_A)).orderBy("ts").collect()
    assert [r.active_kw for r in out] == [1.5, 3.0, 4.5]
    assert {r.ts.date() for r in out} == {dt.date(2024, 2, 1)}
    cal = features.with_calendar(cleaning.ingest_readings(lines_frame(spark, CASE_A))).collect()
    assert {(r.hour, r.day_of_week, r.month, r.year) for r in cal} == {(7, 4, 2, 2024)}
    energy = sorted(r.energy_wh for r in features.with_energy(cleaning.ingest_readings(lines_frame(spark, CASE_A))).collect())
    assert energy == pytest.approx([25.0, 50.0, 75.0])
    metered = sorted(r.metered_wh for r in features.with_metered(cleaning.ingest_readings(lines_frame(spark, CASE_A))).collect())
    assert metered == [6.0, 15.0, 24.0]


def test_epoch_ms_ignores_session_time_zone(spark):
    lines = lines_frame(spark, CASE_A)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = features.with_epoch_ms(cleaning.ingest_readings(lines)).orderBy("ts").collect()
            seen.append([r.epoch_ms for r in rows])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0][0] == 1706770800000
    assert seen[0] == seen[1] == seen[2]


def test_whitespace_and_carriage_returns_are_ignored_around_numbers(spark):
    lines = ["01/02/2024;07:00:00;   1.500;  0.25 ; 230;6;1;2;3\r", "01/02/2024;07:01:00;+1e0;.5;230;6;1;2;3"]
    out = cleaning.ingest_readings(lines_frame(spark, lines)).orderBy("ts").collect()
    assert [(r.active_kw, r.reactive_kvar, r.sub3_wh) for r in out] == [(1.5, 0.25, 3.0), (1.0, 0.5, 3.0)]


@pytest.mark.parametrize("line,reason", BAD_LINES)
def test_bad_line_reason_and_drop_mode(spark, line, reason):
    lines = lines_frame(spark, [line])
    bad = cleaning.quarantine_bad_lines(lines).collect()
    assert [r.reason for r in bad] == [reason]
    assert cleaning.ingest_readings(lines, on_error="drop").count() == 0


@pytest.mark.parametrize("line,reason", BAD_LINES[:5])
def test_fail_mode_names_the_first_bad_line(spark, line, reason):
    lines = lines_frame(spark, CASE_A + [line])
    with pytest.raises(cleaning.BadLineError, match=r"readings_test.txt:8"):
        cleaning.ingest_readings(lines, on_error="fail")


def test_fail_mode_passes_clean_input(spark):
    assert cleaning.ingest_readings(lines_frame(spark, CASE_A), on_error="fail").count() == 3


def test_drop_filters_keep_everything_else(spark):
    lines = lines_frame(spark, CASE_A + ["﻿Date;Time;Global_active_power;Global_reactive_power", "", "x"])
    kept = [r.line for r in cleaning.drop_missing(lines).collect()]
    assert not any("?" in k for k in kept) and "" in kept and len(kept) == 8
    kept = [r.line for r in cleaning.drop_headers(lines).collect()]
    assert not any("Global_active_power;Global_reactive_power" in k for k in kept) and len(kept) == 7


def test_calendar_and_rollup_keys_ignore_session_time_zone(spark):
    from meterlytics.operators import rollups

    lines = lines_frame(spark, CASE_A + ["31/03/2024;02:30:00;1;0;230;1;1;0;0", "27/10/2024;02:30:00;1;0;230;1;1;0;0"])
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            readings = cleaning.ingest_readings(lines)
            cal = sorted(tuple(r) for r in features.with_calendar(readings).collect())
            hours = sorted((r.date, r.hour, r.n_readings) for r in rollups.rollup_hourly(rollups.hourly_totals(readings)).collect())
            seen.append((cal, hours))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
    assert (dt.date(2024, 3, 31), 2, 1) in seen[0][1]


def test_run_ingest_writes_readings_and_quarantine(spark):
    import os
    import tempfile

    from meterlytics.plans.ingest_jobs import run_ingest

    lines = lines_frame(spark, CASE_A + ["01/02/2024;07:06:00;abc;0.25;230;6;1;2;3"])
    out = os.path.join(tempfile.mkdtemp(prefix="meterlytics-test-"), "ingest")
    readings = run_ingest(spark, lines, out)
    assert readings.count() == 3
    assert os.path.isdir(os.path.join(out, "readings", "meter_id=M1"))
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(b.source_file, b.line_no, b.reason) for b in bad] == [("meter_id=M1/2024-02/readings_test.txt", 8, "number")]
    failed = os.path.join(tempfile.mkdtemp(prefix="meterlytics-test-"), "ingest")
    with pytest.raises(cleaning.BadLineError):
        run_ingest(spark, lines, failed, on_error="fail")
    assert not os.path.exists(failed)


def test_epoch_ms_in_another_zone(spark):
    lines = lines_frame(spark, ["01/07/2024;12:00:00;1;0;230;1;0;0;0", "01/01/2024;12:00:00;1;0;230;1;0;0;0"])
    rows = features.with_epoch_ms(cleaning.ingest_readings(lines), tz="Europe/Berlin").orderBy("ts").collect()
    assert [r.epoch_ms for r in rows] == [1704106800000, 1719828000000]


def test_file_lines_lose_one_carriage_return_before_they_are_parsed(spark):
    contents = {"a": "one\r\r\ntwo\r\n\nlast\r", "b": "x\n\r", "c": "", "d": "y\rz\n"}
    files = spark.createDataFrame([(f"/meter_id=A/{name}", text.encode()) for name, text in contents.items()], "path string, content binary")
    lines = split_file_lines(files)
    got = [(r.source_file[-1], r.line_no, r.line) for r in lines.orderBy("source_file", "line_no").collect()]
    assert got == [("a", 1, "one\r"), ("a", 2, "two"), ("a", 3, ""), ("a", 4, "last"), ("b", 1, "x"), ("b", 2, ""), ("d", 1, "y\rz")]
    plan = lines.filter(parsing.is_valid(F.col("line")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(_line" not in plan


def test_a_line_is_valid_only_with_a_real_date_and_a_time_of_day(spark):
    # Made-up lines: every day and month number in common and leap years, and times at the bounds.
    dates = [(d, m, y) for y in (0, 1900, 2000, 2023, 2024, 2100) for m in range(14) for d in range(33)]
    times = [(h, m, s) for h in (0, 9, 19, 23, 24) for m in (0, 59, 60) for s in (0, 59, 60)]
    texts = [(f"{d}/{m:02d}/{y:04d}", "7:00:00") for d, m, y in dates] + [("01/2/2024", f"{h}:{m:02d}:{s}") for h, m, s in times]
    lines = lines_frame(spark, [f"{date};{time};1;0;230;1;0;0;0" for date, time in texts])
    date, time = (F.split("line", ";")[n] for n in (0, 1))
    expected = parsing.date_is_valid(date) & parsing.time_is_valid(time)
    assert lines.filter(parsing.is_valid(F.col("line")) != expected).count() == 0
    assert lines.filter(parsing.is_valid(F.col("line"))).count() == 2193 + 16
