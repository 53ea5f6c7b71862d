"""Session dates and time-scope predicates.

Every scope is written as a half-open range on the raw ``ts`` column rather
than as ``month(ts) = …`` or a shifted-date equality: range predicates push down
to Parquet row-group statistics (and to a date-partitioned store), the other
forms do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import SESSION_CUTOFF_HOUR


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse a naive wall-clock instant in the ledger's own zone."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def session_of(instant: dt.datetime, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> dt.date:
    """The session an instant belongs to: before the cutoff hour it is still
    the previous evening's session."""
    day = instant.date()
    return day - dt.timedelta(days=1) if instant.hour < cutoff_hour else day


def session_date(ts: Column, as_of: dt.datetime, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> Column:
    """Session date of a booking time; undated bookings get the calendar date
    of ``as_of`` (not its session)."""
    shifted = F.date_sub(F.to_date(ts), F.when(F.hour(ts) < cutoff_hour, 1).otherwise(0))
    return F.coalesce(shifted, F.lit(as_of.date()))


def ntz_literal(instant: dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so the Python process's
    local zone never shifts it)."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def ts_between(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``; null ts is out (the predicate is null, which a
    filter treats as false). Kept as plain comparisons so Parquet can skip row
    groups by their ``ts`` statistics."""
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def session_bounds(as_of: dt.datetime, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> tuple[dt.datetime, dt.datetime]:
    session = session_of(as_of, cutoff_hour)
    start = dt.datetime(session.year, session.month, session.day, cutoff_hour)
    return start, start + dt.timedelta(days=1)


def in_current_session(ts: Column, as_of: dt.datetime, cutoff_hour: int = SESSION_CUTOFF_HOUR) -> Column:
    """Bookings of the session running at ``as_of``.

    Undated bookings carry the calendar date of ``as_of`` as their session, so
    they belong to the current session only once the cutoff hour has passed.
    """
    start, end = session_bounds(as_of, cutoff_hour)
    dated = ts_between(ts, start, end)
    if as_of.hour >= cutoff_hour:
        return dated | ts.isNull()
    return dated


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(as_of.year, as_of.month, 1)
    nxt = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
    return start, nxt


def in_month(ts: Column, as_of: dt.datetime) -> Column:
    start, end = month_bounds(as_of)
    return ts_between(ts, start, end)


def date_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    if end < start:
        raise ValueError(f"date range ends before it starts: {start} to {end}")
    first = dt.datetime(start.year, start.month, start.day)
    after = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    return first, after


def in_dates(ts: Column, start: dt.date, end: dt.date) -> Column:
    """Calendar dates from ``start`` to ``end``, both inclusive."""
    first, after = date_bounds(start, end)
    return ts_between(ts, first, after)


def date_spellings(first: dt.date, days: int) -> list[str]:
    """All sheet texts of ``days`` dates from ``first`` on: day and month each
    with or without a leading zero."""
    dates = [first + dt.timedelta(days=i) for i in range(days)]
    return sorted({f"{date.day:{d}}.{date.month:{m}}.{date.year:04d}" for date in dates for d in ("d", "02d") for m in ("d", "02d")})


def default_range(as_of: dt.datetime, days_back: int = 7) -> tuple[dt.date, dt.date]:
    """The default custom range: the ``days_back + 1`` dates up to today."""
    today = as_of.date()
    return today - dt.timedelta(days=days_back), today


def chosen_range(as_of: dt.datetime, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    """Both bounds of a range of which either may be left out: the start is a
    week before today by default, and a start alone is a single date. An end
    before the default start is an error."""
    if start is not None:
        return start, end or start
    first, today = default_range(as_of)
    if end is not None and end < first:
        raise ValueError(f"name a start too: the range would end on {end}, before its default start {first}")
    return first, end or today
