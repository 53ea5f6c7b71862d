"""Per-row views of the normalised ledger: narrow projections, no shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import entry_kind
from ..functions.timescopes import session_date


def signed_net(ledger: DataFrame) -> DataFrame:
    return ledger.select("seq", "action", "amount", "net")


def player_profit(ledger: DataFrame) -> DataFrame:
    """Each booking from the player's side: profit is the negated bank net."""
    return ledger.select("seq", "account", "net", (-F.col("net")).alias("profit"))


def session_dates(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    return ledger.select("seq", "ts", session_date(F.col("ts"), as_of).alias("session_date"))


def classify_entries(ledger: DataFrame) -> DataFrame:
    """Feed label (deposit, payout or bank) and direction of each booking."""
    return ledger.select(
        "seq", "action", entry_kind(F.col("action")).alias("kind"), (F.col("net") > 0).alias("is_inflow")
    )


def flagged_rows(ledger: DataFrame) -> DataFrame:
    """Bookings whose amount or time fell back to a default, with the reason,
    so the sheet rows can be corrected."""
    amount_bad = ~F.col("amount_ok")
    time_bad = ~F.col("ts_ok")
    reason = (
        F.when(amount_bad & time_bad, F.lit("both"))
        .when(amount_bad, F.lit("amount"))
        .otherwise(F.lit("time"))
    )
    return ledger.where(amount_bad | time_bad).select(
        "seq", "date_text", "time_text", "account", "action", reason.alias("reason")
    )


def scoped_rows(ledger: DataFrame) -> DataFrame:
    """The columns the scope reports show."""
    return ledger.select("seq", "ts", "account", "action", "net")
