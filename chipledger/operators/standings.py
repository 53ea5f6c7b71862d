"""Who led the leaderboard when, over the whole history.

An account's standing changes only on dates on which it plays, and holds until
its next one. Each such span of dates is cut into blocks of 1, 2, 4, ... dates, a
few per span. The best standing of every block, and then of the blocks that a
date lies in, gives the date's leader, without a row per account and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import profit_of, total
from ..sources.fs import materialise
from . import filters
from .aggregates import with_session_date

#: Sizes of blocks as powers of two: 2**22 dates are more than the calendar has.
LEVELS = 22


def leaders(sums: DataFrame) -> DataFrame:
    """``number, session_date, account, profit``: the account with the highest
    standing after each date, from ``account, session_date, profit`` (one row per
    account and date). Ties go to the first account in code-point order."""
    # Windows without a key hold one row per date here.
    dates = sums.select("session_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("session_date")) - 1)
    dates = materialise(dates, "session-numbers")
    played = Window.partitionBy("account").orderBy("session_date")
    spans = sums.join(dates, "session_date").select(
        "account",
        F.sum("profit").over(played.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("standing"),
        F.col("number").alias("start"),
        F.coalesce(F.lead("number").over(played), F.lit(dates.count())).alias("end"),
    )
    levels = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    levels = levels.withColumns({"first": F.expr("shiftright(start + shiftleft(1, level) - 1, level)"), "after": F.expr("shiftright(end, level)")}).where("first < after")
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("after") % 2 == 1, F.col("after") - 1))
    blocks = levels.withColumn("block", F.explode(ends)).where("block IS NOT NULL")
    best = F.min(F.struct((-F.col("standing")).alias("behind"), "account")).alias("best")
    tops = blocks.groupBy("level", "block").agg(best)
    within = dates.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn("block", F.expr("shiftright(number, level)"))
    found = within.join(tops, ["level", "block"]).groupBy("number", "session_date").agg(F.min("best").alias("best"))
    return found.select("number", "session_date", "best.account", total(-F.col("best.behind")).alias("profit"))


def leader_reigns(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``started, ended, account, sessions, profit``: the longest runs of session
    dates with the same leader, and the leader's standing at their end. Dated
    player bookings count."""
    dated = filters.player_entries(ledger).where(F.col("ts").isNotNull() & F.col("account").isNotNull())
    sums = with_session_date(dated, as_of).groupBy("account", "session_date").agg(profit_of(F.sum("net")).alias("profit"))
    led = materialise(leaders(materialise(sums, "session-sums")), "session-leaders")  # one row per date
    alike = F.row_number().over(Window.partitionBy("account").orderBy("number"))
    runs = led.withColumn("run", F.col("number") - alike)
    return runs.groupBy("account", "run").agg(
        F.min("session_date").alias("started"), F.max("session_date").alias("ended"), F.count(F.lit(1)).alias("sessions"), F.max_by("profit", "number").alias("profit")
    ).select("started", "ended", "account", "sessions", "profit")
