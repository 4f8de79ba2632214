"""Column expressions that read one raw export line.

A line is ``date;time;active_kw;reactive_kvar;voltage_v;intensity_a;sub1_wh;sub2_wh;sub3_wh``
with ``d/M/yyyy`` dates (padding optional) and ``H:m:s`` times.  Everything here is a
built-in Spark expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlytics.schema import HEADER_MARKER, MEASURES, MISSING_MARKER

# Field 1: day/month/4-digit year, 1-2 digit day and month, nothing else.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# Field 2: hour:minute:second, 1-2 digits each, nothing else.
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# Fields 3-9: a decimal number (optional sign, fraction and exponent) inside optional white space.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = r"^\s*(" + _NUMBER + r")\s*\z"
# A date of the Gregorian calendar and a time of day, so that one match checks a whole line.
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_REAL_DATE = (
    r"(?:(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/[0-9]{4}|(?:29|30)/(?:0?[13-9]|1[0-2])/[0-9]{4}"
    + r"|31/(?:0?[13578]|1[02])/[0-9]{4}|29/0?2/" + _LEAP_YEAR + r")"
)
_CLOCK = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
# A whole readable line: date, time, seven numbers, then any further fields.
VALID_LINE_PATTERN = r"(?s)^" + _REAL_DATE + ";" + _CLOCK + r"(?:;\s*" + _NUMBER + r"\s*){7}(?:;.*)?\z"

# Line classes, in the order they are tested.
MISSING = "missing"
HEADER = "header"
BAD = "bad"
VALID = "valid"

# Reasons a line is bad, in the order they are tested.
REASON_FIELDS = "fields"
REASON_DATE = "date"
REASON_TIME = "time"
REASON_NUMBER = "number"


def is_missing(line: Column) -> Column:
    """True when the line carries the missing-value marker anywhere."""
    return line.contains(MISSING_MARKER)


def is_header(line: Column) -> Column:
    """True when the line holds the header text (case-sensitive substring)."""
    return line.contains(HEADER_MARKER)


def fields(line: Column) -> Column:
    """The ';'-separated fields, keeping empty trailing fields."""
    return F.split(line, ";", -1)


def _field(line: Column, n: int) -> Column:
    """Field 1 or 2 of a line by substring search ('' when absent); no array is built."""
    if n == 1:
        return F.substring_index(line, ";", 1)
    if n == 2:
        return F.when(
            F.instr(line, ";") > 0, F.substring_index(F.substring_index(line, ";", 2), ";", -1)
        ).otherwise(F.lit(""))
    raise ValueError("only fields 1 and 2 are read by substring search")


def _int_text(text: Column) -> Column:
    return text.try_cast("int")


def date_parts(date_text: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of a d/M/yyyy field."""
    return (
        _int_text(F.substring_index(date_text, "/", -1)),
        _int_text(F.substring_index(F.substring_index(date_text, "/", 2), "/", -1)),
        _int_text(F.substring_index(date_text, "/", 1)),
    )


def time_parts(time_text: Column) -> tuple[Column, Column, Column]:
    """(hour, minute, second) of an H:m:s field."""
    return (
        _int_text(F.substring_index(time_text, ":", 1)),
        _int_text(F.substring_index(F.substring_index(time_text, ":", 2), ":", -1)),
        _int_text(F.substring_index(time_text, ":", -1)),
    )


def _make_ts(date_text: Column, time_text: Column) -> Column:
    y, m, d = date_parts(date_text)
    h, mi, s = time_parts(time_text)
    return F.call_function("try_make_timestamp_ntz", y, m, d, h, mi, s)


def _real_date(date_text: Column) -> Column:
    """Gregorian calendar check by integer arithmetic (leap years included)."""
    y, m, d = date_parts(date_text)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_month = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return m.between(1, 12) & d.between(F.lit(1), days_in_month)


def _clock_in_range(time_text: Column) -> Column:
    # Seconds must be checked here: a timestamp constructor rolls second 60 into the next minute.
    h, mi, s = time_parts(time_text)
    return (h <= 23) & (mi <= 59) & (s <= 59)


def date_is_valid(date_text: Column) -> Column:
    """The field names a real calendar date (31/04 and 29/02 of a common year do not)."""
    return F.coalesce(date_text.rlike(DATE_PATTERN) & _real_date(date_text), F.lit(False))


def time_is_valid(time_text: Column) -> Column:
    """The field is a wall-clock time with hour 0-23 and minute and second 0-59."""
    return F.coalesce(time_text.rlike(TIME_PATTERN) & _clock_in_range(time_text), F.lit(False))


def wall_clock(date_text: Column, time_text: Column) -> Column:
    """Timestamp without zone from the two text fields; null unless both are valid."""
    return F.when(date_is_valid(date_text) & time_is_valid(time_text), _make_ts(date_text, time_text))


def line_wall_clock(line: Column) -> Column:
    """Wall-clock time of a line's fields 1-2 when they are valid, whatever the rest holds."""
    return wall_clock(_field(line, 1), _field(line, 2))


def number_text(field: Column) -> Column:
    """The decimal number inside a field with surrounding white space removed, or ''."""
    return F.regexp_extract(field, NUMBER_PATTERN, 1)


def is_valid(line: Column) -> Column:
    """True for a readable reading line that is neither a missing-value nor a header line.

    One regular expression checks the whole line, calendar and clock included.  The expression
    stays small, so it is cheap even when the optimizer copies it into a pushed-down filter.
    """
    ok = ~line.contains(MISSING_MARKER) & ~line.contains(HEADER_MARKER) & line.rlike(VALID_LINE_PATTERN)
    return F.coalesce(ok, F.lit(False))


def reading_values(line: Column) -> dict[str, Column]:
    """ts and the seven measures of a line that :func:`is_valid` accepts.

    Casting a string to double ignores surrounding white space and carriage returns, and
    the shape check has already ruled out anything that is not a plain decimal number.
    """
    parts = fields(line)
    out = {"ts": _make_ts(_field(line, 1), _field(line, 2))}
    for i, name in enumerate(MEASURES):
        out[name] = F.get(parts, i + 2).try_cast("double")
    return out


def bad_reason(line: Column) -> Column:
    """The first rule a non-missing, non-header, invalid line fails.

    'fields' (fewer than 9), 'date', 'time' or 'number'.  Only evaluated for such lines.
    """
    parts = fields(line)
    date_text, time_text = F.get(parts, 0), F.get(parts, 1)
    numbers_ok = F.lit(True)
    for i in range(len(MEASURES)):
        numbers_ok = numbers_ok & (number_text(F.get(parts, i + 2)) != "")
    return (
        F.when(F.size(parts) < 9, F.lit(REASON_FIELDS))
        .when(~date_is_valid(date_text), F.lit(REASON_DATE))
        .when(~time_is_valid(time_text), F.lit(REASON_TIME))
        .when(~numbers_ok, F.lit(REASON_NUMBER))
    )


def line_class(line: Column) -> Column:
    """'missing', 'header', 'valid' or 'bad', tested in that order."""
    return (
        F.when(F.coalesce(is_missing(line), F.lit(False)), F.lit(MISSING))
        .when(F.coalesce(is_header(line), F.lit(False)), F.lit(HEADER))
        .when(is_valid(line), F.lit(VALID))
        .otherwise(F.lit(BAD))
    )
