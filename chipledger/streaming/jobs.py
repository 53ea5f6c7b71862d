"""Streaming versions of ingest, booking intake, alerts and running totals.

Sources are folders (or globs) where export or request files arrive. Each
job records its progress in ``checkpoint`` and writes through a sink that
survives a stop and restart without loss or repeats:

* row-wise outputs use Spark's parquet file sink, whose commit log makes each
  micro-batch visible exactly once;
* booking intake writes several tables per micro-batch from ``foreachBatch``,
  each under a folder named by stream and batch and skipped when already
  committed, so a replayed batch lands once;
* running aggregates use update mode: every micro-batch appends the changed
  keys to a changelog, and readers take the newest row per key. State grows
  with the number of keys (accounts × sessions), the changelog with the keys
  that each micro-batch changes, and no watermark drops back-dated rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import profit_of, total
from ..functions.timescopes import session_date
from ..operators import bookings, normalize
from ..plans.jobs import IntakeTargets, run_intake
from ..schema import LEDGER_SCHEMA, REQUEST_SCHEMA
from ..sources import fs
from ..sources.exports import read_by_layout, stream_exports
from ..sources.store import AppendOnlyTable


def _requests(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(fs.stream_path(spark, source))


def _start(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def named_batches(checkpoint: str, write: Callable[[DataFrame, str], object]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes each micro-batch on with a name.

    The name is the batch's number, zero-padded so that names sort, and the id
    that the stream keeps in its checkpoint. It is the same after a restart,
    and streams with other checkpoints never use it."""

    def process(batch: DataFrame, number: int) -> None:
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        write(batch, f"m{number:012d}-{stream}")

    return process


def normalised_stream(spark: SparkSession, source: str, *, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving export files, bound by header, as normalised rows."""
    return normalize.with_note(normalize.normalise(stream_exports(spark, source, fmt, max_files_per_trigger)))


def ledger_ingest_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every arriving export row, normalised, to the ledger table."""
    rows = normalised_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now).start(table)


#: What the stream knows of an arriving file. The content isn't asked for.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def mixed_export_stream(
    spark: SparkSession,
    source: str,
    table: AppendOnlyTable,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every row of arriving export files, normalised, to ``table``.

    The stream follows the names of the files, and each micro-batch reads its
    files with their own header spelling, column order and types. A stream of
    rows has one schema and would refuse an export whose amounts are numbers
    after one whose amounts are text. At most ``max_files_per_trigger`` names
    reach the driver at once."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)

    def append(batch: DataFrame, name: str) -> None:
        paths = sorted(row["path"] for row in batch.collect())
        if paths:
            parts = [normalize.normalise(export) for export in read_by_layout(batch.sparkSession, paths, fmt)]
            table.append_once(normalize.with_note(normalize.union_ledgers(parts)).select(*LEDGER_SCHEMA.fieldNames()), name)

    names = files.load(fs.stream_path(spark, source)).select("path")
    writer = names.writeStream.option("checkpointLocation", checkpoint).foreachBatch(named_batches(checkpoint, append))
    return _start(writer, available_now).start()


class Changelog(AppendOnlyTable):
    """Update-mode output of a streaming aggregate: one folder of changed rows
    per micro-batch; the current value of a key is its newest row."""

    def merge(self, spark: SparkSession) -> str | None:
        """Not for changelogs: which row is the newest follows from its batch."""
        raise TypeError("a changelog needs its batches apart")

    def current(self, spark: SparkSession, keys: Sequence[str], values: Sequence[str]) -> DataFrame | None:
        folders = self.batches(spark)
        if not folders:
            return None
        stored = spark.read.option("basePath", self.root).parquet(*folders)
        newest = F.max_by(F.struct(*values), F.col("batch")).alias("_newest")
        if keys:
            latest = stored.groupBy(*keys).agg(newest)
        else:
            latest = stored.agg(newest)
        return latest.select(*keys, *[F.col(f"_newest.{v}").alias(v) for v in values])


def _aggregate_stream(aggregated: DataFrame, changelog: Changelog, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(named_batches(checkpoint, changelog.append_once))
    )
    return _start(writer, available_now).start()


def session_profit_stream(
    spark: SparkSession,
    source: str,
    changelog: Changelog,
    checkpoint: str,
    as_of: dt.datetime,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-account session profit, kept current as export rows arrive.

    No watermark: a booking typed in weeks later still updates its own
    session."""
    rows = normalised_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    named = rows.where(F.col("account").isNotNull()).withColumn("session_date", session_date(F.col("ts"), as_of))
    aggregated = named.groupBy("account", "session_date").agg(profit_of(F.sum("net")).alias("profit"))
    return _aggregate_stream(aggregated, changelog, checkpoint, available_now)


def bank_balance_stream(
    spark: SparkSession,
    source: str,
    changelog: Changelog,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The bank's total holdings, kept current as export rows arrive."""
    rows = normalised_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    aggregated = rows.agg(total(F.sum("net")).alias("balance"))
    return _aggregate_stream(aggregated, changelog, checkpoint, available_now)


def bank_alert_stream(
    spark: SparkSession,
    source: str,
    outbox: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """One alert per accepted bank booking request, into an outbox table."""
    requests = _requests(spark, source, max_files_per_trigger)
    alerts = bookings.bank_alerts(bookings.accepted(bookings.validate_bookings(requests)))
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now).start(outbox)


def intake_batch(targets: IntakeTargets, results: AppendOnlyTable):
    """The body of streaming intake, for :func:`named_batches`.

    The micro-batch is cached once and fed to every write; each write is
    keyed by the batch id, so a replay after a failure skips what already
    committed and completes the rest."""

    def process(batch: DataFrame, name: str) -> None:
        batch.persist()
        try:
            rows = run_intake(batch, targets, name)
            results.append_once(rows, name)
        finally:
            batch.unpersist()

    return process


def booking_intake_stream(
    spark: SparkSession,
    source: str,
    targets: IntakeTargets,
    results: AppendOnlyTable,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuous booking intake: validate, append, quarantine, alert."""
    requests = _requests(spark, source, max_files_per_trigger)
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(named_batches(checkpoint, intake_batch(targets, results)))
    return _start(writer, available_now).start()


def await_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
