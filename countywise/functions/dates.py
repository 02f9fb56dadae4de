"""Dates from stored year, month and day parts, and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_int(col: Column | str) -> Column:
    """A stored date part read as a whole number; NULL when it is not one."""
    return _c(col).try_cast("int")


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date named by three parts, padded or not ('4' equals '04').

    NULL when a part is not a number or the date does not exist (April 31), so invalid
    rows can be dropped before any window sees them.
    """
    y, m, d = to_int(year), to_int(month), to_int(day)
    # integer checks only; make_date runs on rows that passed them, so it cannot fail
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(y, m, F.lit(1))
    ok = month_ok & d.between(1, 31) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(ok, F.make_date(y, m, d))


def format_day(date: Column | str) -> Column:
    """A date rendered as its midnight timestamp text, 'yyyy-MM-dd 00:00:00'.

    Built from the ISO date text so that the session time zone cannot shift it.
    """
    return F.concat(_c(date).cast("string"), F.lit(" 00:00:00"))


def stamp_from_name(name: Column | str) -> Column:
    """The wall-clock time named by a snapshot table's trailing 'yyyyMMdd_HHmm', else NULL.

    Returned without a time zone, so it reads the same under any session zone.
    """
    suffix = F.regexp_extract(_c(name), r"(\d{8}_\d{4})$", 1)
    return parse_wall_clock(F.when(suffix != "", suffix), "yyyyMMdd_HHmm")


def parse_wall_clock(text: Column | str, pattern: str) -> Column:
    """Text parsed as a time-zone-free timestamp with ``pattern``; NULL when it does not fit.

    The strict parser only runs on text the lenient one accepted, so a bad value gives
    NULL instead of failing the job.
    """
    t = _c(text)
    ok = F.try_to_timestamp(t, F.lit(pattern)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(t, F.lit(pattern)))
