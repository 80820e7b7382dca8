"""Billing periods, day ranges, hourly slots and hour spines.

Parameters such as ``as_of`` are resolved to literals on the driver (they are
scalars), so that Catalyst folds them and pushes the resulting filters to the
scan. Row-wise calendar work stays in built-in column expressions.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """A date from a date, a datetime or text in ``yyyy-MM-dd`` / ``yyyyMMdd``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    for fmt in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    raise ValueError(f"not a valid date: {value!r}")


def as_minute(text: str) -> dt.datetime:
    """A time written exactly as ``yyyyMMddHHmm``, without a zone; impossible ones are refused."""
    if not re.fullmatch("[0-9]{12}", text):
        raise ValueError(f"not written as yyyyMMddHHmm: {text!r}")
    return dt.datetime.strptime(text, "%Y%m%d%H%M")


def as_utc_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A zone-aware UTC datetime; naive input and ``Z`` suffixes mean UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def previous_period(as_of) -> tuple[int, int]:
    """Year and month of ``as_of - day(as_of)`` days: the month before as_of's.

    2018-03-01 gives (2018, 2); 2019-01-01 gives (2018, 12).
    """
    day = as_date(as_of)
    last = day - dt.timedelta(days=day.day)
    return last.year, last.month


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month."""
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range: {month}")
    return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def check_days(as_of, mode: str = "CURMON", year: int | None = None,
               month: int | None = None) -> tuple[dt.date, dt.date]:
    """First and last day a delivery check covers.

    ``CURMON``: the month of ``as_of - 1 day`` up to that day (on the 1st, all of
    the previous month). ``PREMON``: the whole previous month. ``DAY``: only
    ``as_of``. ``MONTH``: the whole of ``year``/``month``, both required.
    """
    day = as_date(as_of)
    mode = mode.upper()
    if mode == "CURMON":
        last = day - dt.timedelta(days=1)
        return last.replace(day=1), last
    if mode == "PREMON":
        last = day.replace(day=1) - dt.timedelta(days=1)
        return last.replace(day=1), last
    if mode == "DAY":
        return day, day
    if mode == "MONTH":
        if year is None or month is None:
            raise ValueError("MONTH needs both year and month")
        return month_bounds(year, month)
    raise ValueError(f"unknown check mode: {mode}")


def day_sequence(first: dt.date, last: dt.date) -> Column:
    """Array column of every day from ``first`` to ``last``, both included."""
    if last < first:
        raise ValueError(f"empty day range {first}..{last}")
    return F.sequence(F.lit(first), F.lit(last))


def hour_slot_range(as_of, mode: str = "current") -> tuple[int, int]:
    """Lowest and highest hour to check: ``all_day`` 0-23, ``up_to_now`` 0 to
    as_of's hour, ``current`` only as_of's hour (UTC)."""
    hour = as_utc_timestamp(as_of).hour
    if mode == "all_day":
        return 0, 23
    if mode == "up_to_now":
        return 0, hour
    if mode == "current":
        return hour, hour
    raise ValueError(f"unknown hour mode: {mode}")


def slot_text(hour: Column) -> Column:
    """Hour number as the record start-time text ``HH:00:00``."""
    return F.format_string("%02d:00:00", hour)


def slot_sequence(lo: int | Column, hi: int | Column) -> Column:
    """Array of ``HH:00:00`` slots from hour ``lo`` to ``hi``."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.transform(F.sequence(lo_c, hi_c), slot_text)


def hour_steps(start: Column, end: Column) -> Column:
    """Timestamps ``start + k hours`` while not past ``end``; null unless start < end.

    The start's minutes and seconds are kept: 00:30 to 03:00 gives 00:30, 01:30
    and 02:30.
    """
    return F.when(start < end, F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def age_seconds(as_of, ts: Column) -> Column:
    """Seconds from ``ts`` to ``as_of``, fractions kept, as a double."""
    as_of_us = int(as_utc_timestamp(as_of).timestamp() * 1_000_000)
    return (F.lit(as_of_us) - F.unix_micros(ts)).cast("double") / F.lit(1_000_000.0)


def parse_date_strict(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text written exactly in ``fmt``; null when padded, impossible
    (2023-02-29) or written another way."""
    pattern = {"yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$", "yyyyMMdd": r"^\d{8}$"}.get(fmt)
    parsed = F.try_to_date(text, fmt)
    if pattern is None:
        return parsed
    return F.when(text.rlike(pattern), parsed)
