"""Row filters over the normalised ledger.

Each report counts a different set of rows (bank actions in or out, roster
names only, dated rows only, a time scope), so these stay separate small
operators instead of one shared filter. Time scopes are ``ts`` ranges that
Catalyst pushes to the scan; on the store partitioned by ``book_month`` the same
bounds also prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timescopes as ts_
from ..functions.money import is_bank_action
from ..schema import SESSION_CUTOFF_HOUR

SCOPES = ("session", "all", "month", "range")


#: Longest scope, in dates, that is also looked up by its date text.
LISTED_DATES = 31


def _narrowed(df: DataFrame, first: dt.datetime, after: dt.datetime, undated: bool = False) -> DataFrame:
    """Read less for a scope whose exact ``ts`` filter follows.

    The month-partitioned store lists only the scope's months, and the undated
    partition if ``undated`` rows count. Exports are compared with every
    spelling of the scope's dates, which Parquet can skip by and which spares
    all other rows the parsing; undated rows have no spelling to look for."""
    last = (after - dt.timedelta(microseconds=1)).date()
    if "book_month" in df.columns:
        month = F.col("book_month")
        months = month.between(F.lit(first.date().replace(day=1)), F.lit(last.replace(day=1)))
        return df.where(months | month.isNull() if undated else months)
    days = (last - first.date()).days + 1
    if undated or days > LISTED_DATES or "date_text" not in df.columns:
        return df
    return df.where(F.col("date_text").isin(ts_.date_spellings(first.date(), days)))


def player_entries(ledger: DataFrame) -> DataFrame:
    """Drop rows whose action mentions the bank in any case; null actions stay."""
    return ledger.where(~is_bank_action(F.col("action")))


def for_account(ledger: DataFrame, name: str) -> DataFrame:
    """One account, matched exactly (case, spaces and Unicode form count)."""
    return ledger.where(F.col("account") == F.lit(name))


def roster_entries(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose account is a roster name; each row at most once.

    A left-semi join: Spark broadcasts the roster when its measured size is
    under the broadcast threshold and shuffles both sides otherwise, so the
    roster may grow without a size assumption here.
    """
    names = roster.select(F.col("account").alias("_roster_account"))
    return ledger.join(names, F.col("account") == F.col("_roster_account"), "left_semi")


def current_session(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings of the game session running at ``as_of`` (06:00 to 06:00)."""
    start, end = ts_.session_bounds(as_of)
    narrowed = _narrowed(ledger, start, end, undated=as_of.hour >= SESSION_CUTOFF_HOUR)
    return narrowed.where(ts_.in_current_session(F.col("ts"), as_of))


def current_month(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bookings of the calendar month of ``as_of``; undated rows are out."""
    first, after = ts_.month_bounds(as_of)
    return _narrowed(ledger, first, after).where(ts_.in_month(F.col("ts"), as_of))


def date_range(
    ledger: DataFrame,
    as_of: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Calendar dates from ``start`` to ``end`` inclusive.

    Without a start the range is the eight dates up to ``as_of``'s date; with a
    start and no end it is that single date, and with an end and no start it
    begins a week before ``as_of``'s date.
    """
    start, end = ts_.chosen_range(as_of, start, end)
    first, after = ts_.date_bounds(start, end)
    return _narrowed(ledger, first, after).where(ts_.in_dates(F.col("ts"), start, end))


def single_day(ledger: DataFrame, day: dt.date) -> DataFrame:
    return date_range(ledger, dt.datetime(day.year, day.month, day.day), day, day)


def apply_scope(
    ledger: DataFrame,
    scope: str | None,
    as_of: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Choose a time scope; no choice means every row."""
    if scope is None or scope == "all":
        return ledger
    if scope == "session":
        return current_session(ledger, as_of)
    if scope == "month":
        return current_month(ledger, as_of)
    if scope == "range":
        return date_range(ledger, as_of, start, end)
    raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")


def settlement_window(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dated bookings from calendar yesterday and today (not sessions)."""
    today = as_of.date()
    return date_range(ledger, as_of, today - dt.timedelta(days=1), today)
