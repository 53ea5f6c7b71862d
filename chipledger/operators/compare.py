"""Differences between two exports of the same sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import STORED_COLUMNS
from ..sources.exports import to_stored_text

TEXTS = [name for name in STORED_COLUMNS if name != "seq"]


def differences(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``seq, earlier, later`` of the bookings that differ: what each export holds
    under the number, null if it lacks it. Copies of a booking count once. Every
    row is shuffled once as plain columns, and both exports meet in one sort."""
    sides = [to_stored_text(export).withColumn("later", F.lit(later)) for export, later in ((earlier, False), (later, True))]
    together = sides[0].unionByName(sides[1]).repartition("seq")
    row = F.struct(*TEXTS)
    pairs = together.groupBy("seq").agg(F.max(F.when(~F.col("later"), row)).alias("earlier"), F.max(F.when(F.col("later"), row)).alias("later"))
    return pairs.where(~F.col("earlier").eqNullSafe(F.col("later")))


def changes(differing: DataFrame) -> DataFrame:
    """``seq, change, changed`` of :func:`differences`: ``lost`` or ``added`` if
    only the earlier or later export has a booking, else ``edited`` with the names
    of the columns that differ."""
    differs = [F.when(~F.col(f"earlier.{name}").eqNullSafe(F.col(f"later.{name}")), name) for name in TEXTS]
    change = F.when(F.col("later").isNull(), "lost").when(F.col("earlier").isNull(), "added").otherwise("edited")
    return differing.select("seq", change.alias("change"), F.when(change == "edited", F.concat_ws(",", *differs)).alias("changed"))


def lost(differing: DataFrame) -> DataFrame:
    """The bookings among :func:`differences` that only the earlier export has, in
    the stored layout."""
    return differing.where("later IS NULL").select("seq", "earlier.*")


def compare_exports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The :func:`changes` from one export to the other. Text is compared exactly;
    null equals only null."""
    return changes(differences(earlier, later))


def lost_bookings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The bookings that only the earlier export has, in the stored layout."""
    return lost(differences(earlier, later))
