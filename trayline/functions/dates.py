"""Day and week keys, look-back cutoffs and display formats (all in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def lookback_start(as_of, days: int) -> dt.datetime:
    """Midnight UTC of ``as_of - (days - 1)``: the first instant of a window
    of ``days`` calendar days ending on the report date.  The window has no
    upper bound, so later rows count as well."""
    if days is None or days == 0:
        raise ValueError("days must be a positive number")
    if days < 0:
        raise ValueError("days must not be negative")
    start = as_date(as_of) - dt.timedelta(days=days - 1)
    return dt.datetime(start.year, start.month, start.day)


def since(c: str | Column, start: dt.datetime) -> Column:
    """``c >= start`` on the bare column, so the filter reaches the file scan."""
    col = F.col(c) if isinstance(c, str) else c
    return col >= F.lit(start).cast("timestamp")


def monday_week_key(d: Column) -> Column:
    """'YYYY-WW': Monday-started week number within the calendar year; days
    before the year's first Monday are week 00, so weeks split at New Year."""
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def sunday_week_key(d: Column) -> Column:
    """year * 100 + week of the Sunday on or before the day; weeks never
    split at New Year (2024-12-31 and 2025-01-01 are both 202452)."""
    s = F.date_sub(d, F.dayofweek(d) - F.lit(1))
    return (F.year(s) * F.lit(100) + F.floor((F.dayofyear(s) - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")


def tenths_half_up(total: Column, n: Column) -> Column:
    """Mean of ``n`` integers summing to ``total``, in tenths rounded half up,
    computed exactly with integers: (20 * total + n) div (2 * n)."""
    return F.floor((F.lit(20) * total + n) / (F.lit(2) * n)).cast("long")


def tenths_text(tenths: Column) -> Column:
    """Tenths as text with exactly one decimal ('33.3')."""
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(tenths)
    return F.concat(sign, F.floor(a / 10).cast("string"), F.lit("."), (a % 10).cast("string"))


def percent_text(tenths: Column) -> Column:
    """Tenths as text with one decimal and a percent sign ('33.3%')."""
    return F.concat(tenths_text(tenths), F.lit("%"))
