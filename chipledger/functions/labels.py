"""Labels derived per row: feed kind, gain flag, badge words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import DEPOSIT, PAYOUT

# Strict thresholds of the profile badges (euros).
HAI_ABOVE = 50
SPONSOR_BELOW = -50
MOON_ABOVE = 100
TILT_BELOW = -100


def entry_kind(action: Column) -> Column:
    """``deposit``, ``payout`` or ``bank``; case-sensitive substring tests, so
    ``AUSZAHLUNG`` and a null action are ``bank``."""
    return (
        F.when(F.coalesce(action.contains(DEPOSIT), F.lit(False)), F.lit("deposit"))
        .when(F.coalesce(action.contains(PAYOUT), F.lit(False)), F.lit("payout"))
        .otherwise(F.lit("bank"))
    )


def is_gain(profit: Column) -> Column:
    """Zero counts as a gain."""
    return profit >= 0


def badge_words(lifetime: Column, best: Column, worst: Column) -> Column:
    """Space-separated badges in fixed order; empty string when none holds."""
    words = [
        F.when(lifetime > HAI_ABOVE, F.lit("Hai")),
        F.when(lifetime < SPONSOR_BELOW, F.lit("Sponsor")),
        F.when(best > MOON_ABOVE, F.lit("Moon")),
        F.when(worst < TILT_BELOW, F.lit("Tilt")),
    ]
    return F.concat_ws(" ", *words)
