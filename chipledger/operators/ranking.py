"""Rankings, feeds and leaderboards.

Full rankings number every row with :func:`ordering.ordered_scan` (a parallel
prefix scan); top-k reports use Spark's distributed top-k and number only the
k survivors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import is_gain
from ..functions.money import profit_of
from . import aggregates, filters
from .ordering import ordered_scan, top_positions

def profit_order() -> list:
    """Rankings: highest profit first, ties broken by account in code-point
    order (Spark compares strings by UTF-8 bytes, which is code-point order)."""
    return [F.col("profit").desc(), F.col("account").asc()]


def feed_order() -> list:
    """Feed order: newest first, undated bookings last, later bookings first."""
    return [F.col("ts").desc_nulls_last(), F.col("seq").desc()]


def rank_profits(profits: DataFrame) -> DataFrame:
    """Every row of a profit table with ``rank`` 1..n; equal profits get
    different places."""
    ranked = ordered_scan(profits, profit_order(), position="rank", summed=True)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "account", "profit")


def leaderboard(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` players of all time; losers can place."""
    top = top_positions(aggregates.profit_by_account(ledger), profit_order(), k, position="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "account", "profit")


def profit_ranking(
    ledger: DataFrame,
    scope: str | None,
    as_of: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Player profit ranking within a time scope, highest first."""
    scoped = filters.apply_scope(ledger, scope, as_of, start, end)
    return rank_profits(aggregates.profit_by_account(scoped))


def gain_flags(profits: DataFrame) -> DataFrame:
    return profits.select("account", "profit", is_gain(F.col("profit")).alias("is_gain"))


def monthly_ranking(ledger: DataFrame) -> DataFrame:
    """The month-scope ranking for every calendar month of history.

    Ranks restart per month. A window partitioned by month would put a whole
    month in one task; the scan keeps months split across tasks.
    """
    dated = filters.player_entries(ledger).where(
        F.col("ts").isNotNull() & F.col("account").isNotNull()
    )
    monthly = dated.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month"), "account").agg(
        profit_of(F.sum("net")).alias("profit")
    )
    ranked = ordered_scan(monthly, profit_order(), group=["month"], position="rank", summed=True)
    return ranked.select("month", "account", "profit", F.col("rank").cast("int").alias("rank"))


def newest_first(ledger: DataFrame) -> DataFrame:
    """The whole ledger in feed order with positions 1..n."""
    rows = ledger.select("seq", "ts", "account", "action", "net")
    return ordered_scan(rows, feed_order()).select("position", "seq", "ts", "account", "action", "net")


def recent_entries(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The live feed: the ``n`` newest bookings, bank bookings included."""
    rows = ledger.select("seq", "ts", "account", "action", "net")
    return top_positions(rows, feed_order(), n).select("position", "seq", "ts", "account", "action", "net")
