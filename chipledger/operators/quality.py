"""Data-quality reports on the sheet's free-text names and repeated typing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import profit_of
from ..sources.fs import materialise
from .ordering import ordered_scan


def name_key_udf():
    """Comparison key of a typed name: Unicode NFC form, surrounding spaces
    removed, lower case. Spark has no Unicode normalisation, so this small
    vectorised helper runs on the distinct names only. Built by a factory so
    it ships to Python workers by value."""

    @F.pandas_udf(T.StringType())
    def name_key(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return name_key


def name_variants(ledger: DataFrame) -> DataFrame:
    """Accounts whose names differ only by case, surrounding spaces or Unicode
    form, with their bookings and player profit, so they can be merged.

    The ledger is first aggregated per exact name (partial aggregation, so a
    busy player is one row per task); only that small table meets the Python
    helper and the window, whose groups are the few spellings of one name.
    """
    per_name = ledger.where(F.col("account").isNotNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("bookings"), profit_of(F.sum("net")).alias("profit")
    )
    keyed = per_name.withColumn("name_key", name_key_udf()(F.col("account")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (
        keyed.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("name_key", "account", F.col("bookings").cast("long"), "profit", F.col("spellings").cast("long"))
    )


def double_entries(ledger: DataFrame) -> DataFrame:
    """Bookings typed twice: the same account, action, amount and minute under
    different booking numbers. One row per booking number, with the number of
    distinct bookings sharing that content. Exact copies of one booking
    number (a batch stored twice) are a different fault and count once. Rows
    whose amount or time could not be read are left out: their defaults are
    equal without the bookings being so.
    """
    keys = ["account", "action", "amount", "ts"]
    dated = ledger.where(F.col("ts_ok") & F.col("amount_ok") & F.col("account").isNotNull())
    bookings = dated.select("seq", *keys).distinct()
    repeated = (
        bookings.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") > 1)
        .select(*[F.col(k).alias(f"_g_{k}") for k in keys], "entries")
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = term if cond is None else cond & term
    return bookings.join(repeated, cond, "inner").select(
        "seq", "ts", "account", "action", "amount", F.col("entries").cast("long")
    )


def typical_amounts(bookings: DataFrame) -> DataFrame:
    """``account, typical``: the exact median of each account's amounts.

    Equal amounts are counted first, and the counts are summed up in order by a
    parallel scan, so a player with a large share of all bookings takes no task
    of its own."""
    counts = bookings.groupBy("account", "amount").agg(F.count(F.lit(1)).cast("decimal(18,2)").alias("rows"))
    upto = materialise(ordered_scan(counts, [F.col("amount")], group=["account"], value="rows", position=None, running="upto", summed=True), "amount-counts")
    rows = upto.groupBy("account").agg(F.max("upto").alias("all"))
    middle = lambda reached: F.min(F.when(reached, F.col("amount")))
    middles = upto.join(materialise(rows, "account-rows"), "account").groupBy("account").agg(
        middle(2 * F.col("upto") >= F.col("all")).alias("lower"), middle(2 * F.col("upto") > F.col("all")).alias("upper")
    )
    return middles.select("account", ((F.col("lower") + F.col("upper")) / 2).cast("decimal(20,3)").alias("typical"))


def amount_slips(ledger: DataFrame, factor: int = 10) -> DataFrame:
    """Bookings of at least ``factor`` times their account's typical amount, as
    a slipped decimal point would give. Only amounts that parsed and are above
    zero count."""
    bookings = ledger.where(F.col("account").isNotNull() & F.col("amount_ok") & (F.col("amount") > 0)).select("seq", "account", "action", "amount")
    typical = materialise(typical_amounts(bookings), "typical-amounts")
    return bookings.join(typical, "account").where(F.col("amount") >= factor * F.col("typical")).select("seq", "account", "action", "amount", "typical")
