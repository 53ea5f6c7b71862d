"""How players do over their sessions: streaks and falls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import is_gain
from ..functions.money import total


def player_form(sessions: DataFrame) -> DataFrame:
    """Streaks, current run and deepest fall of each account from ``account,
    session_date, profit``, one row per account and session.

    A player's sessions are consecutive if there is none of theirs in between.
    ``current_run`` is negative for losses. ``deepest_fall`` is the largest drop
    of the summed profit from any earlier point, the start at 0 included. The
    windows hold one player's sessions: at most one row per date.
    """
    played = Window.partitionBy("account").orderBy("session_date")
    so_far = played.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("account", "gain").orderBy("session_date")
    rows = sessions.withColumn("gain", is_gain(F.col("profit"))).withColumns(
        {"number": F.row_number().over(played), "sum": F.sum("profit").over(so_far)}
    )
    # Within a run, both numberings go up together.
    rows = rows.withColumn("run", F.col("number") - F.row_number().over(alike))
    rows = rows.withColumn("fall", F.greatest(F.lit(0), F.max("sum").over(so_far)) - F.col("sum"))
    runs = rows.groupBy("account", "gain", "run").agg(
        F.count(F.lit(1)).alias("length"), F.max("number").alias("last"), F.max("fall").alias("fall")
    )
    longest = lambda chosen: F.coalesce(F.max(F.when(chosen, F.col("length"))), F.lit(0)).cast("long")
    signed = F.when(F.col("gain"), F.col("length")).otherwise(-F.col("length"))
    return runs.groupBy("account").agg(
        F.sum("length").alias("sessions"),
        longest(F.col("gain")).alias("longest_gain"),
        longest(~F.col("gain")).alias("longest_loss"),
        F.max_by(signed, "last").alias("current_run"),
        total(F.max("fall")).alias("deepest_fall"),
    )
