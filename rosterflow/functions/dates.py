"""Date and time expressions. Submitted times are wall-clock text with no zone,
so they are parsed as ``timestamp_ntz`` and never shifted by the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions._col import col_of

WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
MICROS_PER_DAY = 86_400_000_000
DOCUMENT_TIME_FORMAT = "yyyy-MM-dd HH'hr'mm'm'ss's'"
EXPORT_TIME_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def parse_wall_clock(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL when it does not parse."""
    v = col_of(c)
    part = [F.regexp_extract(v, WALL_CLOCK_PATTERN, i).try_cast("int") for i in range(1, 7)]
    return F.when(v.rlike(WALL_CLOCK_PATTERN), F.try_make_timestamp_ntz(*part))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def round_to_day(ts) -> Column:
    """Nearest day of a ``timestamp_ntz``: after noon goes to the next day, and
    exactly noon goes to the even day number since 1970-01-01 (half-even)."""
    days = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(ts)) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.bround(days, 0).cast("int"))


def period_from_file(file_name) -> Column:
    """First day of the month named by a ``YYMM...`` file name; NULL when invalid."""
    return F.try_to_date(F.substring(col_of(file_name), 1, 4), "yyMM")


def format_document_time(ts) -> Column:
    """``2023-03-04 05hr06m07s``, the time stamp used in document names."""
    return F.date_format(col_of(ts), DOCUMENT_TIME_FORMAT)


def week_monday(ts) -> Column:
    """Monday of the week that holds ``ts``."""
    return F.date_trunc("week", col_of(ts)).cast("date")
