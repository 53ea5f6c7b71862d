"""Normalisation: one sheet export in any header layout → the typed ledger.

The normalised ledger (``L``) has one row per stored row, copies included:
``seq, date_text, time_text, account, action, amount, net, ts, amount_ok,
ts_ok`` followed by any extra export columns (``Notiz``). Values that fail to
parse fall back (amount 0, time midnight, date null) and the two flags record
where a fallback was used.

Everything is a narrow projection: no shuffle, one pass, whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import signed_net
from ..functions.parsing import amount_value, timestamp_and_flag
from ..schema import LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY
from ..sources.exports import conform, read_export


def normalise(export: DataFrame) -> DataFrame:
    """Parse and sign every row of one export (either header spelling)."""
    conformed = conform(export)
    amount_type = conformed.schema["amount_text"].dataType
    extras = [c for c in conformed.columns if c not in {"seq", "date_text", "time_text", "account", "action", "amount_text"}]
    parsed = amount_value(F.col("amount_text"), amount_type)
    ts, ts_ok = timestamp_and_flag(F.col("date_text"), F.col("time_text"))
    typed = conformed.select(
        "seq",
        F.col("date_text").cast("string").alias("date_text"),
        F.col("time_text").cast("string").alias("time_text"),
        F.col("account").cast("string").alias("account"),
        F.col("action").cast("string").alias("action"),
        F.coalesce(parsed, F.lit(0).cast(MONEY)).alias("amount"),
        parsed.isNotNull().alias("amount_ok"),
        ts.alias("ts"),
        ts_ok.alias("ts_ok"),
        *[F.col(f"`{c}`") for c in extras],
    )
    signed = typed.withColumn("net", signed_net(F.col("action"), F.col("amount")))
    return signed.select(*LEDGER_COLUMNS, *[F.col(f"`{c}`") for c in extras])


def union_ledgers(parts: list[DataFrame]) -> DataFrame:
    """Union normalised ledgers by column name; extras missing on one side are
    null there."""
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


def with_note(df: DataFrame) -> DataFrame:
    """Ensure the ``Notiz`` extra column exists (null when an export lacks it)
    and put the ledger columns in their fixed order."""
    if "Notiz" not in df.columns:
        df = df.withColumn("Notiz", F.lit(None).cast("string"))
    extras = [c for c in df.columns if c not in LEDGER_COLUMNS and c != "Notiz"]
    return df.select(*LEDGER_COLUMNS, "Notiz", *extras)


def ledger_from_exports(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Normalise several exports, each read with its own header layout, and
    combine them into one ledger."""
    parts = [normalise(read_export(spark, p, fmt)) for p in paths]
    return with_note(union_ledgers(parts))


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with the full column set and zero rows."""
    return spark.createDataFrame([], LEDGER_SCHEMA)
