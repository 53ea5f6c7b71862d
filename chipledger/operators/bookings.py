"""Booking requests: validation, stamping into the stored layout, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import cents_text, short_amount_text
from ..schema import (
    ALERT_TAG_EXPENSE,
    ALERT_TAG_INCOME,
    BANK_EXPENSE,
    BOOKING_ACTIONS,
    LEDGER_TZ,
    REJECT_BAD_AMOUNT,
    REJECT_MISSING_NAME,
    REJECT_UNKNOWN_ACTION,
)

STAMPED_COLUMNS = ["seq", "Datum", "Zeit", "Spieler", "Typ", "Betrag"]


def reject_reason(account, action, amount):
    """First failing test: a null or empty name (spaces pass), then a null or
    non-positive amount, then an action other than the four booking actions
    (exact text)."""
    return (
        F.when(account.isNull() | (account == ""), F.lit(REJECT_MISSING_NAME))
        .when(amount.isNull() | (amount <= 0), F.lit(REJECT_BAD_AMOUNT))
        .when(~F.coalesce(action.isin(*BOOKING_ACTIONS), F.lit(False)), F.lit(REJECT_UNKNOWN_ACTION))
    )


def validate_bookings(requests: DataFrame) -> DataFrame:
    """Every request with its ``reject_reason`` (null when accepted)."""
    return requests.withColumn(
        "reject_reason", reject_reason(F.col("account"), F.col("action"), F.col("amount"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def stamp_columns(tz: str = LEDGER_TZ) -> dict:
    """Stored-layout columns of a request: local date and time text (seconds
    dropped, never rounded up), name, action and amount text."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("requested_at"))
    return {
        "Datum": F.date_format(local, "dd.MM.yyyy"),
        "Zeit": F.date_format(local, "HH:mm"),
        "Spieler": F.col("account"),
        "Typ": F.col("action"),
        "Betrag": cents_text(F.col("amount")),
    }


def build_bookings(accepted_requests: DataFrame, tz: str = LEDGER_TZ) -> DataFrame:
    """Accepted requests in the stored sheet layout, stamped with wall-clock
    text in ``tz``; both sides of a clock change follow the zone rules."""
    return accepted_requests.select("seq", *[c.alias(n) for n, c in stamp_columns(tz).items()])


def intake_rows(validated: DataFrame, tz: str = LEDGER_TZ) -> DataFrame:
    """One row per request: its reason, and the stored-layout text for
    accepted ones (null for rejected ones)."""
    ok = F.col("reject_reason").isNull()
    stamped = [F.when(ok, c).alias(n) for n, c in stamp_columns(tz).items()]
    return validated.select("seq", "reject_reason", *stamped)


def bank_alerts(accepted_requests: DataFrame) -> DataFrame:
    """One push alert per accepted booking whose action contains ``Bank``
    (case-sensitive): title, ``name: amount€`` message and tag."""
    bank = accepted_requests.where(F.col("action").contains("Bank"))
    return bank.select(
        "seq",
        F.col("action").alias("title"),
        F.concat(F.col("account"), F.lit(": "), short_amount_text(F.col("amount")), F.lit("€")).alias("message"),
        F.when(F.col("action") == BANK_EXPENSE, F.lit(ALERT_TAG_EXPENSE))
        .otherwise(F.lit(ALERT_TAG_INCOME))
        .alias("tag"),
    )


def union_bookings(ledger_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows plus new bookings, by column name; duplicates stay and a
    column missing on one side is null there."""
    return ledger_rows.unionByName(new_rows, allowMissingColumns=True)
