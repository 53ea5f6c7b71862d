"""Settling a session directly between its players.

Debts and profits are two lines of intervals laid end to end. Where a debt and a
profit overlap, one player pays the other. Sorting the ends of both lines
together and counting them tells which two intervals lie at each piece, so no
player is compared with all others, and a session with many players is sorted by
many tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import total
from ..sources.fs import materialise
from .ordering import ordered_scan


def session_transfers(sessions: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """``session_date, payer, payee, amount`` from ``account, session_date,
    profit``, one row per account and session.

    Who lost more than ``tolerance`` pays exactly that, who won gets exactly
    that, largest first. The bank, a null account, pays or receives the
    difference between the two sums.
    """
    profit = F.col("profit")
    players = sessions.where((profit < -Decimal(tolerance)) | (profit > 0)).select(
        "session_date", (profit < 0).alias("pays"), "account", total(F.abs(profit)).alias("amount")
    )
    players = materialise(players, "session-results")
    surplus = players.groupBy("session_date").agg(F.sum(F.when(F.col("pays"), F.col("amount")).otherwise(-F.col("amount"))).alias("surplus"))
    bank = surplus.where("surplus <> 0").select(
        "session_date", (F.col("surplus") < 0).alias("pays"), F.lit(None).cast("string").alias("account"), total(F.abs("surplus")).alias("amount")
    )
    largest_first = [F.col("account").isNull(), F.col("amount").desc(), F.col("account")]
    lines = ordered_scan(players.unionByName(bank), largest_first, group=["session_date", "pays"], value="amount", position="place", running="upto", summed=True)
    lines = materialise(lines, "transfer-lines")

    # Both lines are equally long now. At each end, the intervals of the pair are
    # those after the ones that ended before.
    ends = lines.select("session_date", "pays", "upto", F.col("pays").cast("int").cast("decimal(3,2)").alias("one"))
    ends = ordered_scan(ends, [F.col("upto"), F.col("pays").desc()], group=["session_date"], value="one", position="ended", running="payers", summed=True)
    pays, payers = F.col("pays").cast("long"), F.col("payers").cast("long")
    pieces = ends.select("session_date", "upto", (payers + 1 - pays).alias("payer_place"), (F.col("ended") - payers + pays).alias("payee_place"))
    side = lambda role, chosen: lines.where(chosen).select(
        "session_date", F.col("place").alias(f"{role}_place"), F.col("account").alias(role), (F.col("upto") - F.col("amount")).alias(f"{role}_from")
    )
    paired = pieces.join(side("payer", F.col("pays")), ["session_date", "payer_place"]).join(side("payee", ~F.col("pays")), ["session_date", "payee_place"])
    amount = total(F.col("upto") - F.greatest("payer_from", "payee_from"))
    return paired.select("session_date", "payer", "payee", amount.alias("amount")).where("amount > 0")
