"""Page reports: several report sections as one refreshable table.

A page is returned in long form, one row per displayed item, with a
``section`` column naming the part of the page it belongs to. All sections
come from one normalised ledger plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, ranking, timeline
from ..sources import tables
from ..sources.fs import materialise
from . import params
from .reports import _as_of, load_ledger

PAGE_VALUE = "decimal(30,3)"

_PAGE_COLUMNS = {
    "section": "string",
    "position": "long",
    "seq": "long",
    "ts": "timestamp_ntz",
    "account": "string",
    "action": "string",
    "metric": "string",
    "value": PAGE_VALUE,
    "label": "string",
}


def _shape(df: DataFrame, section: str, **columns) -> DataFrame:
    """Project a section onto the page columns; absent ones are null."""
    out = []
    for name, dtype in _PAGE_COLUMNS.items():
        if name == "section":
            expr = F.lit(section)
        elif name in columns:
            expr = columns[name] if not isinstance(columns[name], str) else F.col(columns[name])
        else:
            expr = F.lit(None)
        out.append(expr.cast(dtype).alias(name))
    return df.select(*out)


def _page_ledger(spark: SparkSession, source_dir: str, ledger: DataFrame | None) -> DataFrame:
    """The ledger passed in, else the exports, read and parsed once and stored
    for all sections of the page."""
    if ledger is not None:
        return ledger
    return materialise(load_ledger(spark, source_dir).drop("date_text", "time_text", "Notiz"), "page-ledger")


def overview_page(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bank balance, the live feed of the newest bookings and the top players."""
    ledger = _page_ledger(spark, source_dir, ledger)
    balance = _shape(aggregates.bank_balance(ledger), "balance", metric=F.lit("balance"), value="balance")
    feed = _shape(
        ranking.recent_entries(ledger, params.FEED_LENGTH),
        "feed",
        position="position",
        seq="seq",
        ts="ts",
        account="account",
        action="action",
        metric=F.lit("net"),
        value="net",
    )
    top = _shape(
        ranking.leaderboard(ledger, params.LEADERBOARD_PLACES),
        "leaderboard",
        position="rank",
        account="account",
        metric=F.lit("profit"),
        value="profit",
    )
    return balance.unionByName(feed).unionByName(top)


def statistics_page(spark: SparkSession, source_dir: str, scope: str = "session", as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Scoped profit ranking, balance timeline with its axis range, and the
    profiles of roster players (over all history, whatever the scope)."""
    when = _as_of(as_of)
    ledger = _page_ledger(spark, source_dir, ledger)
    ranked = _shape(
        ranking.profit_ranking(ledger, scope, when),
        "ranking",
        position="rank",
        account="account",
        metric=F.lit("profit"),
        value="profit",
        label=F.when(F.col("profit") >= 0, F.lit("gain")).otherwise(F.lit("loss")),
    )
    points = timeline.balance_timeline(ledger, scope, when)
    series = _shape(points, "timeline", position="position", seq="seq", ts="ts", metric=F.lit("balance"), value="balance")
    bounds = timeline.balance_range(points)
    axis = bounds.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast(PAGE_VALUE).alias("value"))
                    for m in ("low", "high", "padded_low", "padded_high")
                ]
            )
        ).alias("_axis")
    )
    axis = _shape(axis, "axis", metric=F.col("_axis.metric"), value=F.col("_axis.value"))
    profiles = aggregates.player_profiles(ledger, tables.read_roster(spark, source_dir), when)
    prof = profiles.select(
        "account",
        "badges",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast(PAGE_VALUE).alias("value"))
                    for m in ("lifetime", "best", "worst")
                ]
            )
        ).alias("_stat"),
    )
    prof = _shape(prof, "profile", account="account", metric=F.col("_stat.metric"), value=F.col("_stat.value"), label="badges")
    return ranked.unionByName(series).unionByName(axis).unionByName(prof)
