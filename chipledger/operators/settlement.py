"""Settlement: who owes the bank, with SEPA payment requests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.encoding import PURPOSE_PREFIX, QR_SERVICE_URL, epc_payload, payment_link
from ..functions.money import profit_of, total
from ..sources.fs import materialise
from . import filters


def payment_requests(
    debtor_rows: DataFrame, owner: str, iban: str, prefix: str = PURPOSE_PREFIX
) -> DataFrame:
    """One EPC transfer payload per debtor for the payee ``owner``/``iban``.

    The payee is a job parameter (one row), passed as literals rather than
    joined, so no join is needed to attach it.
    """
    purpose = F.concat(F.lit(f"{prefix} "), F.col("account"))
    return debtor_rows.select(
        "account",
        "owed",
        epc_payload(F.lit(owner), F.lit(iban), F.col("owed"), purpose).alias("payload"),
    )


def payment_links(requests: DataFrame, base_url: str = QR_SERVICE_URL) -> DataFrame:
    """Attach the percent-encoded QR-service link of each payload."""
    return requests.withColumn("link", payment_link(F.col("payload"), base_url))


def settlement_by_day(ledger: DataFrame, roster: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Debtors as the settlement would list them on every calendar date.

    For each date ``d`` with at least one dated roster booking, a roster
    account's window is its bookings on ``d`` and ``d - 1``. Each daily sum is
    emitted for its own date (marked as a day with bookings) and for the next
    one, then summed per (day, account): two partial aggregations instead of a
    self-join over a date range. The days with bookings come from the same
    aggregated table, so the ledger is scanned once. Undated bookings drop out
    after the sums: a filter on ``ts`` before them would parse every date again.
    """
    sums = ledger.groupBy("account", F.to_date("ts").alias("day")).agg(F.sum("net").alias("_net"), F.count("ts").alias("_dated"))
    sums = sums.where("_dated > 0").drop("_dated")
    daily = filters.roster_entries(sums, roster)  # one row per account and day meets the roster
    shifted = daily.select(
        "account",
        "_net",
        F.explode(
            F.array(
                F.struct(F.col("day").alias("day"), F.lit(True).alias("own")),
                F.struct(F.date_add(F.col("day"), 1).alias("day"), F.lit(False).alias("own")),
            )
        ).alias("_d"),
    ).select("account", "_net", F.col("_d.day").alias("day"), F.col("_d.own").alias("own"))
    windows = shifted.groupBy("day", "account").agg(
        F.sum("_net").alias("_net"), F.max(F.col("own").cast("int")).alias("_own")
    )
    # Both branches read every aggregate column, so they plan the same
    # aggregation below and Spark reuses its shuffle instead of rescanning.
    active_days = windows.where((F.col("_own") == 1) & F.col("_net").isNotNull()).select("day").distinct()
    debts = windows.where(F.col("_net") > F.lit(Decimal(tolerance)))
    return debts.join(active_days, "day", "left_semi").select(
        "day", "account", total(F.col("_net")).alias("owed")
    )


def missed_bookings(ledger: DataFrame, roster: DataFrame, days: int = 2) -> DataFrame:
    """Bookings of roster players that no settlement showed, because they were
    typed in ``days`` or more dates after their own.

    A booking is as late as the latest date among all bookings with its number
    or a smaller one. So it is late from the number on under which a date that
    far ahead first appeared. That number is found per calendar date, which
    leaves a table of dates for the window instead of the ledger.
    """
    day = F.to_date("ts")
    dated = ledger.where(F.col("ts").isNotNull())
    first = dated.groupBy(day.alias("day")).agg(F.min("seq").alias("first_seq"))
    ahead = Window.orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, -days)
    late = materialise(first.select("day", F.min("first_seq").over(ahead).alias("late_from")), "late-numbers")
    missed = dated.withColumn("day", day).join(late, "day").where("seq >= late_from").drop("late_from")
    return filters.roster_entries(missed, roster)


def missed_totals(missed: DataFrame) -> DataFrame:
    """What each account still owes (negative) or is owed for missed bookings."""
    return missed.groupBy("account").agg(
        F.count(F.lit(1)).alias("bookings"), F.min("day").alias("first_day"), F.max("day").alias("last_day"), profit_of(F.sum("net")).alias("profit")
    )
