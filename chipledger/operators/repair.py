"""Repairing what the sheet's typists meant: copies, names, amounts and times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import signed_net
from ..functions.parsing import amount_value, meant_amount, meant_date, meant_time, timestamp_and_flag
from ..schema import MONEY
from ..sources.exports import conform
from ..sources.fs import materialise
from .quality import name_key_udf

CELLS = ["seq", "date_text", "time_text", "account", "action", "amount_text"]


def roster_spellings(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """``account, roster_name`` of the accounts that are no roster name but match
    exactly one, apart from case, surrounding spaces and Unicode form. Only the
    distinct names are compared."""
    key = name_key_udf()(F.col("account")).alias("key")
    names = roster.select("account").distinct()
    single = names.select("account", key).groupBy("key").agg(F.count(F.lit(1)).alias("names"), F.max("account").alias("roster_name")).where("names = 1")
    unknown = accounts.where("account IS NOT NULL").select("account").distinct().join(names, "account", "left_anti")
    return unknown.select("account", key).join(single, "key").select("account", "roster_name")


def repaired_cells(export: DataFrame) -> DataFrame:
    """One export with amount and time as ledger reports read them, and as they
    were meant (``meant_amount``, ``meant_ts``)."""
    rows = conform(export).select(*CELLS)
    kind = rows.schema["amount_text"].dataType
    amount = lambda text: F.coalesce(amount_value(text, kind), F.lit(0).cast(MONEY))
    meant = meant_amount(F.col("amount_text")) if isinstance(kind, T.StringType) else F.col("amount_text")
    ts, _ = timestamp_and_flag(F.col("date_text"), F.col("time_text"))
    meant_ts, _ = timestamp_and_flag(meant_date(F.col("date_text")), meant_time(F.col("time_text")))
    return rows.select(
        "seq", "account", "action", amount(F.col("amount_text")).alias("amount"), amount(meant).alias("meant_amount"), ts.alias("ts"), meant_ts.alias("meant_ts")
    )


def repaired_ledger(current: DataFrame, older: DataFrame, roster: DataFrame) -> DataFrame:
    """The bookings of both exports as they were meant.

    Rows of the current export with the same number are copies, and one stays.
    ``account_fixed``, ``amount_fixed`` and ``ts_fixed`` mark the values that
    differ from what the normalised ledger holds.
    """
    rows = repaired_cells(current).dropDuplicates(["seq"]).unionByName(repaired_cells(older))
    accounts = conform(current).select("account").unionByName(conform(older).select("account"))
    spellings = materialise(roster_spellings(accounts, roster), "roster-spellings")
    named = rows.join(spellings, "account", "left")
    return named.select(
        "seq",
        F.coalesce("roster_name", "account").alias("account"),
        "action",
        F.col("meant_amount").alias("amount"),
        signed_net(F.col("action"), F.col("meant_amount")).alias("net"),
        F.col("meant_ts").alias("ts"),
        F.col("roster_name").isNotNull().alias("account_fixed"),
        (F.col("meant_amount") != F.col("amount")).alias("amount_fixed"),
        (~F.col("meant_ts").eqNullSafe(F.col("ts"))).alias("ts_fixed"),
    )
