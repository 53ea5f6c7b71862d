"""Jobs with side effects: ingest, booking intake, settlement outbox.

Each job writes through :mod:`chipledger.sources.store` (append-only batch
folders, committed atomically by Spark's file commit protocol) and returns the
rows it produced. The ``(spark, source_dir)`` variants write into a fresh
folder under the session's shared workspace; production callers pass their
own store locations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import bookings, compare, erasure, normalize, repair, settlement
from ..schema import LEDGER_SCHEMA
from ..sources import fs, tables
from ..sources.store import AppendOnlyTable, LedgerStore, LedgerVersions, new_batch_id, read_normalised, write_normalised
from . import params, reports


@dataclass
class IntakeTargets:
    """Where booking intake writes: the ledger store, the quarantine of
    rejected requests and the outbox of push alerts."""

    ledger: LedgerStore
    quarantine: AppendOnlyTable
    alerts: AppendOnlyTable

    @classmethod
    def under(cls, root: str, ledger_base: list[str] | None = None) -> IntakeTargets:
        return cls(
            LedgerStore(f"{root}/ledger", ledger_base),
            AppendOnlyTable(f"{root}/quarantine"),
            AppendOnlyTable(f"{root}/alerts"),
        )


def ingest_exports(spark: SparkSession, export_paths: list[str], target: str) -> DataFrame:
    """Normalise the sheet exports and store the ledger all reports read,
    partitioned by booking month; returns the stored rows."""
    ledger = normalize.ledger_from_exports(spark, export_paths)
    write_normalised(ledger, target)
    return read_normalised(spark, target).select(*LEDGER_SCHEMA.fieldNames())


def ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise both exports and store the ledger, partitioned by month, in a fresh
    folder of the session's workspace; returns the stored rows."""
    return ingest_exports(spark, tables.export_paths(source_dir), fs.workspace(spark, "normalised-ledger"))


def run_intake(requests: DataFrame, targets: IntakeTargets, batch_id: str | None = None) -> DataFrame:
    """Validate requests, append accepted bookings to the ledger, quarantine
    rejects, then raise bank alerts.

    Alerts are written only after the ledger append has committed. With a
    caller-chosen ``batch_id`` every write is idempotent, so a retried batch
    stores each booking, reject and alert once.
    """
    batch_id = batch_id or new_batch_id("intake-")
    validated = bookings.validate_bookings(requests)
    ok = bookings.accepted(validated)
    targets.ledger.append_once(bookings.build_bookings(ok), batch_id)
    targets.quarantine.append_once(bookings.rejected(validated), batch_id)
    targets.alerts.append_once(bookings.bank_alerts(ok), batch_id)
    return bookings.intake_rows(validated)


def booking_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run booking intake over the submitted requests: accepted bookings are appended
    to a ledger store based on the current export, rejects quarantined, bank
    alerts written after the append; returns one row per request."""
    root = fs.workspace(spark, "booking-intake")
    targets = IntakeTargets.under(root, [tables.table_path(source_dir, tables.CURRENT_EXPORT)])
    return run_intake(tables.read_requests(spark, source_dir), targets)


def validate_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request with its reason; rejected ones also go to a quarantine."""
    validated = bookings.validate_bookings(tables.read_requests(spark, source_dir))
    AppendOnlyTable(f"{fs.workspace(spark, 'quarantine')}").append(bookings.rejected(validated))
    return validated.select("seq", "account", "action", "amount", "reject_reason")


def bank_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for accepted bank bookings, written to an outbox table."""
    validated = bookings.validate_bookings(tables.read_requests(spark, source_dir))
    alerts = bookings.bank_alerts(bookings.accepted(validated))
    outbox = AppendOnlyTable(fs.workspace(spark, "alert-outbox"))
    outbox.append(alerts)
    return outbox.read(spark).select("seq", "title", "message", "tag")


def _store_with_batch(spark: SparkSession, source_dir: str) -> LedgerStore:
    """A ledger store whose base is the current export, with the accepted
    booking requests appended as one new batch."""
    store = LedgerStore(
        f"{fs.workspace(spark, 'ledger-store')}",
        [tables.table_path(source_dir, tables.CURRENT_EXPORT)],
    )
    store.append(reports.build_bookings(spark, source_dir))
    return store


def append_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored ledger after appending the accepted requests once."""
    return _store_with_batch(spark, source_dir).read(spark)


def append_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append accepted requests, then read the store back as normalised rows."""
    stored = _store_with_batch(spark, source_dir).read(spark)
    return normalize.with_note(normalize.normalise(stored))


def settlement_run(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Debtors with encoded payment requests, written to a payment outbox."""
    links = settlement.payment_links(reports.payment_requests(spark, source_dir, as_of, ledger=ledger))
    outbox = AppendOnlyTable(fs.workspace(spark, "payment-outbox"))
    outbox.append(links.select("account", "owed", "payload", "link"))
    stored = outbox.read(spark)
    return stored.select("account", "owed", "payload", "link")


def missed_settlements(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings typed in too late for any settlement to show, written to a review
    table; returns what each roster player still owes or is owed for them."""
    ledger = ledger if ledger is not None else reports.load_ledger(spark, source_dir)
    review = AppendOnlyTable(fs.workspace(spark, "missed-bookings"))
    review.append(settlement.missed_bookings(ledger, tables.read_roster(spark, source_dir)))
    return settlement.missed_totals(review.read(spark))


def repaired_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger as its typists meant it, without re-appended copies, written as a
    table of its own beside the stored ledger; says what was repaired in each row."""
    current, older = (tables.read_table(spark, source_dir, name) for name in tables.EXPORTS)
    target = fs.workspace(spark, "repaired-ledger")
    repaired = repair.repaired_ledger(current, older, tables.read_roster(spark, source_dir))
    write_normalised(repaired, target)
    return read_normalised(spark, target).select(*repaired.columns)


def forget_player(spark: SparkSession, store: LedgerVersions, name: str) -> list[str]:
    """Erase a player's name from the stored ledger. Readers get the ledger without
    it from one instant on. Then the older versions go; returns the folders of those
    that another run wrote, which still hold the name and must be removed by hand."""
    store.replace(erasure.without_name(store.read(spark).select(*LEDGER_SCHEMA.fieldNames()), name))
    return store.expire(spark)


def forgotten_player(spark: SparkSession, source_dir: str, name: str = params.FORGOTTEN_PLAYER) -> DataFrame:
    """Store the ledger of both exports, then erase a player who asked for it;
    returns the stored rows."""
    store = LedgerVersions(fs.workspace(spark, "ledger-versions"))
    store.replace(normalize.ledger_from_exports(spark, tables.export_paths(source_dir)))
    forget_player(spark, store, name)
    return store.read(spark).select(*LEDGER_SCHEMA.fieldNames())


def recover_lost_bookings(earlier: DataFrame, later: DataFrame, store: AppendOnlyTable) -> DataFrame:
    """Compare two exports of the sheet and write the bookings that the later one
    lost to ``store``, in the stored layout, ready to be appended again. Returns
    every difference. The exports are compared once, and what differs is kept for
    both results."""
    differing = fs.materialise(compare.differences(earlier, later), "export-differences")
    store.append(compare.lost(differing))
    return compare.changes(differing)
