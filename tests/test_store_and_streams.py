"""Append-only storage and streaming restarts without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chipledger.plans.jobs import IntakeTargets, run_intake
from chipledger.sources.store import AppendOnlyTable, LedgerStore
from chipledger.streaming import jobs as streams

from . import edge

STORED = pa.schema(
    [("seq", pa.int64())] + [(c, pa.string()) for c in ["Datum", "Zeit", "Spieler", "Typ", "Betrag", "Notiz"]]
)


def _land(folder: str, name: str, rows) -> None:
    """Drop one export file into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*[r + (None,) for r in rows])) if rows else [[] for _ in STORED]
    table = pa.table([pa.array(list(c), t.type) for c, t in zip(cols, STORED)], schema=STORED)
    pq.write_table(table, os.path.join(folder, name))


def test_append_keeps_earlier_rows_and_duplicates(spark, scratch):
    store = LedgerStore(f"{scratch}/ledger")
    batch = edge.export(spark, edge.ROWS[:3])
    store.append(batch)
    store.append(batch)
    stored = store.read(spark)
    assert stored.count() == 6
    assert stored.columns == ["seq", "Datum", "Zeit", "Spieler", "Typ", "Betrag", "Notiz"]


def test_append_once_is_idempotent(spark, scratch):
    table = AppendOnlyTable(f"{scratch}/t")
    df = spark.createDataFrame([(1, "x")], "k long, v string")
    assert table.append_once(df, "m000000000001") is True
    assert table.append_once(df, "m000000000001") is False
    assert table.read(spark).count() == 1


def test_store_with_read_only_base(spark, scratch):
    base = f"{scratch}/base.parquet"
    edge.export(spark).write.parquet(base)
    store = LedgerStore(f"{scratch}/ledger", [base])
    store.append(edge.export(spark, edge.ROWS[:2]))
    assert store.read(spark).count() == 17
    assert spark.read.parquet(base).count() == 15


def test_replayed_intake_batch_lands_once(spark, scratch):
    requests = spark.createDataFrame(
        [(1, "Ann", "Bank Einnahme", Decimal("5.00"), dt.datetime(2024, 1, 1, 12, 0)),
         (2, "", "Einzahlung", Decimal("5.00"), dt.datetime(2024, 1, 1, 12, 0))],
        "seq long, account string, action string, amount decimal(18,2), requested_at timestamp_ntz",
    )
    targets = IntakeTargets.under(scratch)
    run_intake(requests, targets, "m000000000000")
    run_intake(requests, targets, "m000000000000")
    assert targets.ledger.read(spark).count() == 1
    assert targets.quarantine.read(spark).count() == 1
    assert targets.alerts.read(spark).count() == 1


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch):
    landing, table, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    _land(landing, "a.parquet", edge.ROWS[:5])
    streams.await_completion(streams.ledger_ingest_stream(spark, landing, table, checkpoint, max_files_per_trigger=1))
    assert spark.read.parquet(table).count() == 5
    # The stream stops; more files arrive, one repeating rows already seen.
    _land(landing, "b.parquet", edge.ROWS[5:])
    _land(landing, "c.parquet", edge.ROWS[:2])
    streams.await_completion(streams.ledger_ingest_stream(spark, landing, table, checkpoint, max_files_per_trigger=1))
    out = spark.read.parquet(table)
    assert out.count() == 17
    assert out.where(F.col("seq") == 1).count() == 2


def _streamed(spark, scratch, fmt):
    streams.await_completion(
        streams.ledger_ingest_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", fmt=fmt, max_files_per_trigger=1)
    )
    return sorted((r.seq, r.account, r.action, r.net, r.ts) for r in spark.read.parquet(f"{scratch}/out").collect())


def test_streamed_csv_is_bound_by_header(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as out:
        out.write("seq,Typ,Spieler,Betrag,Zeit,Datum\n1,Auszahlung,Ann,10,21:05,1.3.2024\n")
    assert _streamed(spark, scratch, "csv") == [(1, "Ann", "Auszahlung", Decimal("-10.00"), dt.datetime(2024, 3, 1, 21, 5))]


def test_streamed_parquet_has_either_header_spelling(spark, scratch):
    _land(f"{scratch}/in", "a.parquet", [(1, "1.3.2024", "21:05", "Ann", "Auszahlung", "10")])
    older = pq.read_table(f"{scratch}/in/a.parquet").rename_columns(
        ["seq", "Datum", "Zeitstempel", "Name", "Aktion", "Betrag", "Notiz"]
    )
    pq.write_table(older.drop_columns("Notiz"), f"{scratch}/in/b.parquet")
    row = (1, "Ann", "Auszahlung", Decimal("-10.00"), dt.datetime(2024, 3, 1, 21, 5))
    assert _streamed(spark, scratch, "parquet") == [row, row]


def test_exports_of_all_layouts_stream_into_one_ledger(spark, scratch):
    """Either header spelling, any column order, amounts as text or numbers, a
    missing column, and a stop after the first files."""
    current = edge.export(spark, edge.ROWS[:6])
    older = edge.export(spark, edge.ROWS[6:9]).withColumnsRenamed({"Spieler": "Name", "Typ": "Aktion", "Zeit": "Zeitstempel"})
    older = older.withColumn("Betrag", F.translate("Betrag", ",", ".").cast("double"))
    landing, table = f"{scratch}/landing", AppendOnlyTable(f"{scratch}/ledger")
    land = lambda df: df.coalesce(1).write.mode("append").parquet(landing)
    run = lambda: streams.await_completion(streams.mixed_export_stream(spark, landing, table, f"{scratch}/checkpoint", max_files_per_trigger=2))
    land(older.select(*reversed(older.columns)))
    land(current.limit(3))
    run()
    land(current.where("seq > 3").select("Betrag", "seq", "Typ", "Datum", "Zeit", "Spieler"))
    land(edge.export(spark, edge.ROWS[9:]).withColumn("Notiz", F.lit("made up")))
    land(current.where("seq = 1").drop("Zeit"))
    run()
    run()
    found = table.read(spark).select("seq", F.date_format("ts", "yyyy-MM-dd HH:mm"), F.col("net").cast("string"), "Notiz").collect()
    expected = [(seq, ts, net, "made up" if seq > 9 else None) for seq, (ts, net, *_) in edge.EXPECTED.items()]
    assert sorted(map(tuple, found)) == sorted([*expected, (1, "2024-02-28 00:00", "50.00", None)])


def test_session_profit_stream_counts_back_dated_rows(spark, scratch):
    landing = f"{scratch}/in"
    changelog = streams.Changelog(f"{scratch}/changes")
    _land(landing, "a.parquet", edge.ROWS[:8])
    run = lambda: streams.await_completion(
        streams.session_profit_stream(spark, landing, changelog, f"{scratch}/cp", edge.AS_OF, max_files_per_trigger=1)
    )
    run()
    # A booking typed in later for an old session.
    late = [(99, "28.02.2024", "21:00", "Ann", "Einzahlung", "10")]
    _land(landing, "b.parquet", edge.ROWS[8:] + late)
    run()
    got = {(r.account, r.session_date): r.profit for r in changelog.current(spark, ["account", "session_date"], ["profit"]).collect()}
    assert got[("Ann", dt.date(2024, 2, 28))] == Decimal("110.25")
    assert got[("Ann", dt.date(2024, 3, 1))] == Decimal("-25.00")


def test_balance_stream_restarts(spark, scratch):
    landing = f"{scratch}/in"
    changelog = streams.Changelog(f"{scratch}/changes")
    _land(landing, "a.parquet", edge.ROWS[:7])
    streams.await_completion(streams.bank_balance_stream(spark, landing, changelog, f"{scratch}/cp"))
    _land(landing, "b.parquet", edge.ROWS[7:])
    streams.await_completion(streams.bank_balance_stream(spark, landing, changelog, f"{scratch}/cp"))
    assert changelog.current(spark, [], ["balance"]).first().balance == Decimal("212.26")


def test_failed_attempt_is_ignored_and_retry_lands_once(spark, scratch):
    table = AppendOnlyTable(f"{scratch}/t")
    df = spark.createDataFrame([(1, "x")], "k long, v string")
    # A crashed attempt: data files written, commit marker missing.
    crashed = f"{table.batch_path('m000000000007')}~crashed"
    df.write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    assert table.read(spark) is None
    assert table.append_once(df, "m000000000007") is True
    assert table.append_once(df, "m000000000007") is False
    assert table.read(spark).count() == 1


def test_racing_attempts_count_once(spark, scratch, monkeypatch):
    """Both attempts look for the batch before either has committed."""
    table = AppendOnlyTable(f"{scratch}/t")
    df = spark.range(3)
    with monkeypatch.context() as patch:
        patch.setattr(AppendOnlyTable, "committed", lambda *_: False)
        assert table.append_once(df, "m1") and table.append_once(df, "m1")
    assert table.read(spark).count() == 3 and len(table.replaced(spark)) == 1


def test_merged_batches_read_as_before(spark, scratch):
    table = AppendOnlyTable(f"{scratch}/t")
    numbers = lambda: sorted(r.id for r in table.read(spark).collect())
    assert table.merge(spark) is None
    for i in range(4):
        table.append_once(spark.range(i, i + 2), f"m{i}")
    before = numbers()
    assert table.merge(spark) and numbers() == before == [0, 1, 1, 2, 2, 3, 3, 4]
    assert len(table.batches(spark)) == 1 and table.merge(spark) is None
    assert not table.append_once(spark.range(9), "m2") and table.append_once(spark.range(7, 8), "m4")
    assert table.merge(spark) and numbers() == [*before, 7] and len(table.batches(spark)) == 1
    assert not any(table.append_once(spark.range(9), f"m{i}") for i in range(5)) and len(table.replaced(spark)) == 6


def test_a_merge_that_stops_halfway_changes_nothing(spark, scratch):
    table = AppendOnlyTable(f"{scratch}/t")
    for i in range(3):
        table.append_once(spark.range(i, i + 1), f"m{i}")
    os.remove(f"{table.batch_path(table.merge(spark))}/_SUCCESS")
    assert len(table.batches(spark)) == 3 and table.append_once(spark.range(3, 4), "m3")
    assert table.merge(spark) and sorted(r.id for r in table.read(spark).collect()) == [0, 1, 2, 3]


def test_of_two_merges_at_once_one_counts(spark, scratch, monkeypatch):
    table = AppendOnlyTable(f"{scratch}/t")
    for i in range(3):
        table.append_once(spark.range(i, i + 1), f"m{i}")
    found = table._current(spark)
    with monkeypatch.context() as patch:
        patch.setattr(AppendOnlyTable, "_current", lambda *_: found)
        table.merge(spark)
        table.append_once(spark.range(3, 4), "m3")
        table.merge(spark)
    assert sorted(r.id for r in table.read(spark).collect()) == [0, 1, 2, 3]


REQUESTS = pa.schema(
    [("seq", pa.int64()), ("account", pa.string()), ("action", pa.string()),
     ("amount", pa.decimal128(18, 2)), ("requested_at", pa.timestamp("us"))]
)


def _land_requests(folder: str, name: str, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table([pa.array(list(c), t.type) for c, t in zip(cols, REQUESTS)], schema=REQUESTS)
    pq.write_table(table, os.path.join(folder, name))


def test_intake_and_alert_streams_restart_without_loss_or_repeats(spark, scratch):
    # Invented booking requests.
    first = [
        (1, "Ann", "Bank Einnahme", Decimal("5.00"), dt.datetime(2024, 1, 1, 12, 0)),
        (2, "", "Einzahlung", Decimal("5.00"), dt.datetime(2024, 1, 1, 12, 0)),
        (3, "Bob", "Einzahlung", Decimal("7.50"), dt.datetime(2024, 1, 1, 12, 5)),
    ]
    second = [
        (4, "Snacks", "Bank Ausgabe", Decimal("3.10"), dt.datetime(2024, 1, 2, 23, 30)),
        (4, "Snacks", "Bank Ausgabe", Decimal("3.10"), dt.datetime(2024, 1, 2, 23, 30)),
    ]
    landing = f"{scratch}/requests"
    targets = IntakeTargets.under(f"{scratch}/intake")
    results = AppendOnlyTable(f"{scratch}/results")
    outbox = f"{scratch}/outbox"

    def run():
        streams.await_completion(
            streams.booking_intake_stream(spark, landing, targets, results, f"{scratch}/cp-intake", max_files_per_trigger=1)
        )
        streams.await_completion(streams.bank_alert_stream(spark, landing, outbox, f"{scratch}/cp-alerts"))

    _land_requests(landing, "a.parquet", first)
    run()
    _land_requests(landing, "b.parquet", second)
    run()
    run()
    assert results.read(spark).count() == 5
    assert sorted(r.seq for r in targets.ledger.read(spark).collect()) == [1, 3, 4, 4]
    assert targets.quarantine.read(spark).count() == 1
    assert sorted(r.seq for r in targets.alerts.read(spark).collect()) == [1, 4, 4]
    alerts = spark.read.parquet(outbox)
    assert sorted((r.seq, r.message) for r in alerts.collect()) == [
        (1, "Ann: 5.0€"), (4, "Snacks: 3.1€"), (4, "Snacks: 3.1€")
    ]


def test_merging_batches_needs_no_shuffle(spark, scratch):
    table = AppendOnlyTable(f"{scratch}/table")
    for number in range(3):
        table.append_once(spark.range(number, number + 2), f"b{number}")
    context, group = spark.sparkContext, "merge-without-shuffle"
    context.setJobGroup(group, "merge")
    try:
        table.merge(spark)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = context.statusTracker().getJobIdsForGroup(group)
    assert jobs and all(len(context.statusTracker().getJobInfo(job).stageIds) == 1 for job in jobs)
    assert sorted(r.id for r in table.read(spark).collect()) == [0, 1, 1, 2, 2, 3]
