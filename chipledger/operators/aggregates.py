"""Aggregations over the normalised ledger.

All of them are plain ``groupBy().agg()`` plans: Spark aggregates partially
inside each map task before the shuffle, so a hot account (one player holding a
large share of all rows) contributes one partial row per task rather than all
its rows to one reducer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import badge_words
from ..functions.money import profit_of, total
from ..functions.timescopes import session_date
from ..schema import BADGES
from . import filters


def bank_balance(ledger: DataFrame) -> DataFrame:
    """One row: the sum of every signed booking; 0.00 for an empty ledger."""
    return ledger.agg(total(F.coalesce(F.sum("net"), F.lit(0))).alias("balance"))


def profit_by_account(ledger: DataFrame) -> DataFrame:
    """Player profit per account, bank actions out, null accounts out."""
    players = filters.player_entries(ledger).where(F.col("account").isNotNull())
    return players.groupBy("account").agg(profit_of(F.sum("net")).alias("profit"))


def lifetime_profit(ledger: DataFrame) -> DataFrame:
    """Profit per account over all history, bank rows included."""
    named = ledger.where(F.col("account").isNotNull())
    return named.groupBy("account").agg(profit_of(F.sum("net")).alias("lifetime"))


def with_session_date(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    return ledger.withColumn("session_date", session_date(F.col("ts"), as_of))


def session_profit(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Profit per account and session; sessions without bookings have no row."""
    named = with_session_date(ledger.where(F.col("account").isNotNull()), as_of)
    return named.groupBy("account", "session_date").agg(profit_of(F.sum("net")).alias("profit"))


def session_extremes(sessions: DataFrame) -> DataFrame:
    """Best and worst session profit per account."""
    return sessions.groupBy("account").agg(
        F.max("profit").alias("best"), F.min("profit").alias("worst")
    )


def profiles(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lifetime, best, worst and badges per account in one pass.

    The lifetime is the sum of the account's session profits, so one shuffle
    for the session table and a second, much smaller one over it give all
    three figures.
    """
    sessions = session_profit(ledger, as_of)
    stats = sessions.groupBy("account").agg(
        total(F.sum("profit")).alias("lifetime"),
        F.max("profit").alias("best"),
        F.min("profit").alias("worst"),
    )
    return stats.withColumn("badges", badge_words(F.col("lifetime"), F.col("best"), F.col("worst")))


def account_badges(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    return profiles(ledger, as_of).select("account", "badges")


def player_profiles(ledger: DataFrame, roster: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Profiles of roster players with at least one booking."""
    return filters.roster_entries(profiles(ledger, as_of), roster).select(
        "account", "lifetime", "best", "worst", "badges"
    )


def player_profile(ledger: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """The profile of one account; the name filter reaches the scan."""
    return profiles(filters.for_account(ledger, name), as_of).select(
        "account", "lifetime", "best", "worst", "badges"
    )


def badge_counts(profile_rows: DataFrame) -> DataFrame:
    """How many profiles hold each badge; always one row per badge word."""
    words = F.split(F.col("badges"), " ")
    counts = profile_rows.agg(
        *[F.count_if(F.array_contains(words, w)).alias(w) for w in BADGES]
    )
    pairs = ", ".join(f"'{w}', `{w}`" for w in BADGES)
    return counts.select(F.expr(f"stack({len(BADGES)}, {pairs}) as (badge, players)")).select(
        "badge", F.col("players").cast("long").alias("players")
    )


def session_bank_result(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The bank's net per session, every row counted."""
    return with_session_date(ledger, as_of).groupBy("session_date").agg(total(F.sum("net")).alias("net"))


def settlement_totals(ledger: DataFrame, roster: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Net result per roster player over calendar yesterday and today."""
    totals = filters.settlement_window(ledger, as_of).groupBy("account").agg(profit_of(F.sum("net")).alias("profit"))
    return filters.roster_entries(totals, roster)


def debtors(totals: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Accounts whose result is strictly below ``-tolerance``; owed is positive.
    The comparison is exact decimal, so a result of exactly -0.01 is out."""
    limit = F.lit(-Decimal(tolerance))
    return totals.where(F.col("profit") < limit).select(
        "account", total(-F.col("profit")).alias("owed")
    )


def debt_summary(debtor_rows: DataFrame) -> DataFrame:
    """One row: number of debtors and the total owed (0.00 when none)."""
    return debtor_rows.agg(
        F.count(F.lit(1)).alias("debtors"),
        total(F.coalesce(F.sum("owed"), F.lit(0))).alias("total_owed"),
    )


def player_activity(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Attendance per player and month: bookings, distinct sessions played,
    money brought in and taken out. Dated player bookings only. An evening that
    runs past the end of a month counts in the month it began in."""
    players = with_session_date(filters.player_entries(ledger).where(F.col("account").isNotNull()), as_of)
    # Undated bookings count for nothing here. A filter on ts would parse every
    # date again.
    dated = F.when(F.col("ts").isNotNull(), F.col("net"))
    sessions = players.groupBy("account", "session_date").agg(
        F.count("ts").alias("_bookings"), F.sum(F.when(dated > 0, dated)).alias("_in"), F.sum(F.when(dated < 0, dated)).alias("_out")
    )
    return sessions.where("_bookings > 0").groupBy(F.trunc("session_date", "month").alias("month"), "account").agg(
        F.sum("_bookings").alias("bookings"),
        F.count(F.lit(1)).alias("sessions"),
        total(F.coalesce(F.sum("_in"), F.lit(0))).alias("deposited"),
        total(F.coalesce(-F.sum("_out"), F.lit(0))).alias("paid_out"),
    )
