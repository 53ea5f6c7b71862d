"""How full the table gets: players and chips per session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import total
from . import filters
from .aggregates import with_session_date


def table_load(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``session_date, peak_players, peak_at, peak_chips``: the most players at the
    table in one minute, the first such minute, and the most chips in play.

    A player is there from the minute of their first booking to that of their
    last. Bookings are summed up by player and then by minute, so the windows
    hold at most the minutes of one session."""
    dated = filters.player_entries(ledger).where(F.col("ts").isNotNull() & F.col("account").isNotNull())
    rows = with_session_date(dated, as_of).withColumn("minute", F.date_trunc("minute", "ts").cast("timestamp_ntz"))
    per_minute = rows.groupBy("session_date", "account", "minute").agg(F.sum("net").alias("chips"))
    stays = per_minute.groupBy("session_date", "account").agg(F.min("minute").alias("came"), F.max("minute").alias("left"))
    change = lambda minute, players: F.struct(minute.alias("minute"), F.lit(players).alias("players"), F.lit(0).cast("decimal(28,2)").alias("chips"))
    moves = stays.select("session_date", F.inline(F.array(change(F.col("came"), 1), change(F.col("left") + F.expr("INTERVAL 1 MINUTE"), -1))))
    chips = per_minute.select("session_date", "minute", F.lit(0).alias("players"), "chips")
    minutes = moves.unionByName(chips).groupBy("session_date", "minute").agg(F.sum("players").alias("players"), F.sum("chips").alias("chips"))
    so_far = Window.partitionBy("session_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = minutes.select("session_date", "minute", F.sum("players").over(so_far).alias("players"), F.sum("chips").over(so_far).alias("chips"))
    fullest = F.min(F.struct((-F.col("players")).alias("players"), "minute"))
    peaks = at.groupBy("session_date").agg(fullest.alias("peak"), F.max("chips").alias("chips"))
    return peaks.select(
        "session_date", (-F.col("peak.players")).alias("peak_players"), F.col("peak.minute").alias("peak_at"), total(F.greatest(F.lit(0), "chips")).alias("peak_chips")
    )
