"""Schemas and defaults shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Text that marks a header line in a meter export (case-sensitive substring).
HEADER_MARKER = "Global_active_power;Global_reactive_power"
# Character that marks a missing value in a meter export line.
MISSING_MARKER = "?"

# The seven measures of one reading, in export-line field order (fields 3-9).
MEASURES = [
    "active_kw",
    "reactive_kvar",
    "voltage_v",
    "intensity_a",
    "sub1_wh",
    "sub2_wh",
    "sub3_wh",
]

READINGS_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

METER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

METER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Default time-of-use tariff: price per kWh for hours 0..23.
#   hours 0-4 and 10-15: 4; hours 5-6, 16-19 and 22-23: 6; hours 7-9: 12; hours 20-21: 10.
DEFAULT_RATES = [4, 4, 4, 4, 4, 6, 6, 12, 12, 12, 4, 4, 4, 4, 4, 4, 6, 6, 6, 6, 10, 10, 6, 6]

# Peak window used by the peak-load analyses: hours 7 to 10 inclusive (07:00-10:59).
PEAK_FIRST_HOUR = 7
PEAK_LAST_HOUR = 10

# Forecast defaults: draws per one-step forecast, draws per peak forecast,
# paths per horizon week, the order statistic reported, weeks and steps.
NEXT_DAY_DRAWS = 999
PEAK_DRAWS = 1000
HORIZON_PATHS = 999
REPORTED_RANK = 11
HORIZON_WEEKS = 52
HORIZON_STEPS = 8
DEFAULT_SEED = 42

# Lateness limit of the feed stream, in seconds after the end of a reading's hour.
DEFAULT_LATENESS_S = 2 * 3600
