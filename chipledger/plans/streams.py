"""Streaming jobs run over a source folder until its files are consumed.

Each function starts the stream with an ``availableNow`` trigger (process
everything that has arrived, then stop), waits for it, and returns the
resulting table as a batch DataFrame. Running it again with the same
checkpoint would pick up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timescopes import as_datetime
from ..schema import LEDGER_SCHEMA, TOTAL
from ..sources import fs, tables
from ..sources.store import AppendOnlyTable
from ..streaming import jobs as streams
from . import params
from .jobs import IntakeTargets


def ledger_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the current export as a stream of arriving files into a normalised
    ledger table (file sink, exactly once); returns the table."""
    root = fs.workspace(spark, "ledger-ingest-stream")
    query = streams.ledger_ingest_stream(
        spark, tables.table_path(source_dir, tables.CURRENT_EXPORT), f"{root}/ledger", f"{root}/checkpoint"
    )
    streams.await_completion(query)
    return spark.read.parquet(f"{root}/ledger").select(*LEDGER_SCHEMA.fieldNames())


def mixed_export_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the exports of either layout as one stream of arriving files into a
    normalised ledger table, each file bound by its own header; returns the table."""
    root = fs.workspace(spark, "mixed-export-stream")
    table = AppendOnlyTable(f"{root}/ledger")
    source = f"{source_dir.rstrip('/')}/{{{','.join(tables.EXPORTS)}}}.parquet"
    streams.await_completion(streams.mixed_export_stream(spark, source, table, f"{root}/checkpoint"))
    stored = table.read(spark, LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if stored is None else stored


def session_profit_stream(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Keep per-account session profit current as export rows arrive, back-dated
    rows included; returns the newest value per account and session."""
    root = fs.workspace(spark, "session-profit-stream")
    changelog = streams.Changelog(f"{root}/changes")
    query = streams.session_profit_stream(
        spark,
        tables.table_path(source_dir, tables.CURRENT_EXPORT),
        changelog,
        f"{root}/checkpoint",
        as_datetime(as_of if as_of is not None else params.AS_OF),
    )
    streams.await_completion(query)
    current = changelog.current(spark, ["account", "session_date"], ["profit"])
    if current is None:
        return spark.createDataFrame([], "account string, session_date date, profit decimal(28,2)")
    return current


def bank_balance_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the bank's total holdings current as export rows arrive; returns one row."""
    root = fs.workspace(spark, "bank-balance-stream")
    changelog = streams.Changelog(f"{root}/changes")
    query = streams.bank_balance_stream(
        spark, tables.table_path(source_dir, tables.CURRENT_EXPORT), changelog, f"{root}/checkpoint"
    )
    streams.await_completion(query)
    current = changelog.current(spark, [], ["balance"])
    if current is None:
        return spark.range(1).select(F.lit(0).cast(TOTAL).alias("balance"))
    return current.select(F.coalesce(F.col("balance"), F.lit(0)).cast(TOTAL).alias("balance"))


def bank_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emit one alert per accepted bank booking as requests arrive, into an outbox
    table (file sink, exactly once); returns the outbox."""
    root = fs.workspace(spark, "bank-alert-stream")
    query = streams.bank_alert_stream(
        spark, tables.table_path(source_dir, tables.REQUESTS), f"{root}/outbox", f"{root}/checkpoint"
    )
    streams.await_completion(query)
    return spark.read.parquet(f"{root}/outbox").select("seq", "title", "message", "tag")


def booking_intake_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run booking intake continuously over arriving requests, each micro-batch
    written once to the ledger store, quarantine, alert outbox and results; returns
    the results."""
    root = fs.workspace(spark, "booking-intake-stream")
    targets = IntakeTargets.under(root, [tables.table_path(source_dir, tables.CURRENT_EXPORT)])
    results = AppendOnlyTable(f"{root}/results")
    query = streams.booking_intake_stream(
        spark, tables.table_path(source_dir, tables.REQUESTS), targets, results, f"{root}/checkpoint"
    )
    streams.await_completion(query)
    stored = results.read(spark)
    if stored is None:
        return spark.createDataFrame(
            [], "seq long, reject_reason string, Datum string, Zeit string, Spieler string, Typ string, Betrag string"
        )
    return stored.select("seq", "reject_reason", "Datum", "Zeit", "Spieler", "Typ", "Betrag")
