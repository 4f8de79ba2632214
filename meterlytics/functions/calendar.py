"""Calendar expressions over wall-clock timestamps (``timestamp_ntz``).

None of these depend on the session time zone: tariffs and days follow the
meter's wall clock, with no daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time, read as UTC."""
    date_us = F.unix_date(ts.cast("date")).cast("long") * F.lit(US_PER_DAY)
    second_us = (F.extract(F.lit("SECOND"), ts) * F.lit(US_PER_SECOND)).cast("long")
    return (
        date_us
        + F.hour(ts).cast("long") * F.lit(US_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(US_PER_MINUTE)
        + second_us
    )


def from_epoch_micros(us: Column) -> Column:
    """The wall-clock time that so many microseconds from 1970-01-01 00:00:00 make."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(us / F.lit(US_PER_SECOND)).cast("decimal(18,6)"))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, reading the wall-clock time as UTC."""
    return F.floor(epoch_micros(ts) / F.lit(1000)).cast("long")


def epoch_millis_in_zone(ts: Column, tz: str) -> Column:
    """Whole milliseconds since the epoch, reading the wall-clock time in zone ``tz``."""
    seconds = F.extract(F.lit("SECOND"), ts)
    zoned = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit(tz))
    return F.unix_millis(zoned)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with fractions."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(US_PER_SECOND))


def day_of_week(date: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(date) - F.lit(1)


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday by the calendar date alone; public holidays are weekdays."""
    return F.dayofweek(date).isin(1, 7)


def day_type(date: Column) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    return F.when(is_weekend(date), F.lit("weekend")).otherwise(F.lit("weekday"))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.make_date(F.year(date), F.month(date), F.lit(1))


def hour_end_micros(ts: Column) -> Column:
    """Epoch microseconds of the end of the reading's clock hour."""
    us = epoch_micros(ts)
    return us - F.pmod(us, F.lit(US_PER_HOUR)) + F.lit(US_PER_HOUR)
