"""Which session debts are still open once payments are set against them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import total
from ..sources.fs import materialise
from .ordering import ordered_scan


def open_debts(sessions: DataFrame, payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """``account, session_date, owed, paid, still_open, settled_at``, one row per
    debt.

    ``sessions`` has ``account, session_date, profit``, ``payments`` has ``account,
    amount, paid_at``. An account's money covers its oldest debts first. Debts and
    payments are summed up in order, and a debt is settled by the first payment
    whose sum reaches the debt's. Counting the payments before that point finds it
    without comparing debts and payments in pairs, and an account with many
    payments is sorted by many tasks."""
    owed = sessions.where(F.col("profit") < -Decimal(tolerance)).select("account", "session_date", total(-F.col("profit")).alias("owed"))
    debts = materialise(ordered_scan(owed, [F.col("session_date")], group=["account"], value="owed", position=None, running="upto", summed=True), "debts")
    received = materialise(payments.groupBy("account", "paid_at").agg(total(F.sum("amount")).alias("amount")), "payments")
    received = ordered_scan(received, [F.col("paid_at")], group=["account"], value="amount", position="place", running="upto", summed=True)
    received = materialise(received, "payment-sums")

    one = lambda number: F.lit(number).cast("decimal(3,2)").alias("one")
    ends = debts.select("account", "upto", "session_date", one(0)).unionByName(received.select("account", "upto", F.lit(None).cast("date").alias("session_date"), one(1)))
    # At equal sums the debt comes first: the payment there settles it.
    ends = ordered_scan(ends, [F.col("upto"), F.col("one")], group=["account"], value="one", position=None, running="before", summed=True)
    settled = ends.where("session_date IS NOT NULL").select("account", "session_date", (F.col("before").cast("long") + 1).alias("place"))
    settled = settled.join(received.select("account", "place", F.col("paid_at").alias("settled_at")), ["account", "place"]).drop("place")
    money = materialise(received.groupBy("account").agg(F.max("upto").alias("money")), "payment-totals")
    paid = F.greatest(F.lit(0), F.least("owed", F.coalesce("money", F.lit(0)) - F.col("upto") + F.col("owed")))
    rows = debts.join(money, "account", "left").join(settled, ["account", "session_date"], "left")
    return rows.select("account", "session_date", "owed", total(paid).alias("paid"), total(F.col("owed") - paid).alias("still_open"), "settled_at")
