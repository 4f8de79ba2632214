"""Data-quality operators against brute-force versions on small invented files."""

from __future__ import annotations

import datetime as dt

from meterlytics.operators import feed as feed_ops
from meterlytics.operators import quality
from meterlytics.schema import METER_FEED_SCHEMA, METER_LINES_SCHEMA

LANDED = dt.datetime(2024, 3, 1)
OK = "01/02/2024;07:{:02d}:00;1;0;230;1;0;0;0"
MISS = "01/02/2024;07:{:02d}:00;?;?;?;?;?;?;"


def _brute_runs(rows):
    out = []
    by_file = {}
    for meter, f, n, line in rows:
        by_file.setdefault(f, {})[n] = (meter, "?" in line)
    for f, lines in by_file.items():
        run = None
        for n in sorted(lines):
            meter, miss = lines[n]
            if miss and run is not None and n == run[2] + 1:
                run[2] = n
            elif miss:
                if run:
                    out.append(tuple(run))
                run = [meter, n, n, f]
            else:
                if run:
                    out.append(tuple(run))
                run = None
        if run:
            out.append(tuple(run))
    return sorted((m, f, a, b) for m, a, b, f in out)


def test_missing_value_runs_match_brute_force(spark):
    layout_a = [MISS, MISS, OK, MISS, OK, OK, MISS, MISS, MISS, "Date;Time;Global_active_power;Global_reactive_power", MISS]
    layout_b = [OK, MISS, "bad?line", OK]
    rows = [("A", "fa", i + 1, text.format(i)) for i, text in enumerate(layout_a)]
    rows += [("B", "fb", i + 1, text.format(i)) for i, text in enumerate(layout_b)]
    rows += [("A", "fa", 2, MISS.format(1)), ("B", "fb", 9, MISS.format(9))]  # a copy, and a line after a gap in numbering
    df = spark.createDataFrame([(m, f, n, LANDED, t) for m, f, n, t in rows], METER_LINES_SCHEMA)
    got = sorted(
        (r.meter_id, r.source_file, r.first_line_no, r.last_line_no)
        for r in quality.missing_value_runs(df).collect()
    )
    assert got == _brute_runs(rows)
    sizes = {(r.source_file, r.first_line_no): (r.n_lines, r.first_ts, r.last_ts) for r in quality.missing_value_runs(df).collect()}
    assert sizes[("fa", 7)] == (3, dt.datetime(2024, 2, 1, 7, 6), dt.datetime(2024, 2, 1, 7, 8))
    assert sizes[("fb", 2)][0] == 2 and sizes[("fb", 2)][2] is None


def test_feed_gaps_match_brute_force(spark):
    base = dt.datetime(2024, 5, 1, 23, 55)
    minutes = [0, 1, 2, 5, 6, 7, 12, 13, 30, 31, 32, 33, 34, 60 * 24 + 3]
    rows = [(i, "F1", base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m, seconds=5)) + (1.0,) * 7 for i, m in enumerate(minutes)]
    rows.append((99, "F1", base + dt.timedelta(minutes=5), base + dt.timedelta(hours=3)) + (None,) * 7)
    feed = spark.createDataFrame(rows, METER_FEED_SCHEMA)
    got = sorted((r.gap_start, r.gap_end, r.n_minutes) for r in feed_ops.gaps(feed_ops.latest_versions(feed)).collect())
    expected = []
    ts = sorted(set(minutes))
    for a, b in zip(ts, ts[1:]):
        if b - a > 1:
            expected.append((base + dt.timedelta(minutes=a + 1), base + dt.timedelta(minutes=b - 1), b - a - 1))
    assert got == expected


def test_top_meters_by_month_breaks_ties_by_meter_id(spark):
    from meterlytics.operators import cleaning, revenue, rollups

    # Invented meters: several share the same monthly energy, so the text order of ids decides.
    rows = []
    for i, kw in enumerate([5, 3, 3, 3, 9, 1, 3, 7, 2, 3, 3, 4]):
        meter = f"M{(i * 7) % 12:02d}"
        rows.append((meter, f"meter_id={meter}/f.txt", 1, LANDED, f"01/02/2024;07:00:00;{kw};0;230;1;0;0;0"))
    lines = spark.createDataFrame(rows, METER_LINES_SCHEMA)
    monthly = rollups.rollup_monthly(rollups.priced(rollups.hourly_totals(cleaning.ingest_readings(lines))))
    got = [r.meter_id for r in revenue.top_meters(monthly).orderBy("rank").collect()]
    brute = [m for m, _ in sorted(((r[0], float(r[4].split(";")[2])) for r in rows), key=lambda x: (-x[1], x[0]))][:10]
    assert got == brute
