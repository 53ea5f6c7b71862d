"""Column expressions for signed amounts and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import TOTAL


def is_outflow(action: Column) -> Column:
    """True when the action moves money out of the bank (payout or expense).

    Matching is on the lower-cased text, so any letter case counts. A null
    action is never an outflow.
    """
    lowered = F.lower(action)
    return F.coalesce(
        lowered.contains("ausgabe") | lowered.contains("auszahlung"), F.lit(False)
    )


def signed_net(action: Column, amount: Column) -> Column:
    """The bank's signed view of an amount.

    Outflows are negated only when the stored amount is positive, so an amount
    already typed negative is not flipped twice.
    """
    return F.when(is_outflow(action) & (amount > 0), -amount).otherwise(amount)


def is_bank_action(action: Column) -> Column:
    """True when the action mentions the bank in any letter case; null → False."""
    return F.coalesce(F.lower(action).contains("bank"), F.lit(False))


def total(column: Column) -> Column:
    """A money sum, typed as ``DECIMAL(28,2)``."""
    return column.cast(TOTAL)


def profit_of(net_sum: Column) -> Column:
    """Player's side of a bank sum."""
    return total(-net_sum)


def cents_text(amount: Column) -> Column:
    """Amount with a dot and exactly two decimals (``10.00``)."""
    return amount.cast("decimal(38,2)").cast("string")


def short_amount_text(amount: Column) -> Column:
    """Amount as a float would print it in a message: two decimals, then one
    trailing zero removed (``10.00`` → ``10.0``, ``12.50`` → ``12.5``)."""
    return F.regexp_replace(cents_text(amount), "0$", "")
