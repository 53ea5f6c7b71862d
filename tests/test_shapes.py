"""Export shapes: header spellings, column order, missing and extra columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chipledger.operators import aggregates, normalize, timeline
from chipledger.sources import exports

from . import edge


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_header_only_export(spark):
    empty = normalize.normalise(edge.export(spark, []))
    assert empty.count() == 0
    assert [f.name for f in normalize.with_note(empty).schema.fields][:10] == [
        "seq", "date_text", "time_text", "account", "action", "amount", "net", "ts", "amount_ok", "ts_ok"
    ]
    assert aggregates.bank_balance(empty).first().balance == Decimal("0.00")
    assert timeline.balance_range_all(empty).count() == 0
    assert aggregates.profit_by_account(empty).count() == 0


def test_older_headers_and_reordered_columns(spark):
    current = normalize.normalise(edge.export(spark))
    older = edge.export(spark).withColumnsRenamed({"Spieler": "Name", "Typ": "Aktion", "Zeit": "Zeitstempel"})
    reordered = older.select(*reversed(older.columns))
    assert _rows(normalize.normalise(reordered)) == _rows(current)


def test_missing_time_column(spark):
    ledger = normalize.normalise(edge.export(spark).drop("Zeit"))
    got = {r.seq: (r.ts, r.ts_ok) for r in ledger.collect()}
    assert got[7] == (dt.datetime(2024, 3, 1), False)
    assert got[15] == (None, False)
    assert all(not ok for _, ok in got.values())


def test_missing_amount_column(spark):
    ledger = normalize.normalise(edge.export(spark).drop("Betrag"))
    assert {r.amount for r in ledger.collect()} == {Decimal("0.00")}


def test_extra_column_is_kept(spark):
    with_extra = edge.export(spark).withColumn("Notiz", F.lit("x")).withColumn("Tisch", F.lit("2"))
    ledger = normalize.normalise(with_extra)
    assert {"Notiz", "Tisch"} <= set(ledger.columns)
    conformed = exports.conform(with_extra)
    assert conformed.columns[:6] == ["seq", "date_text", "time_text", "account", "action", "amount_text"]


def test_single_row_range_padding(spark):
    one = normalize.normalise(edge.export(spark, edge.ROWS[:1]))
    got = timeline.balance_range(timeline.balance_timeline(one, "all", edge.AS_OF)).first()
    assert (got.low, got.high, got.padded_low, got.padded_high) == (Decimal("50.00"), Decimal("50.00"), 40.0, 60.0)


def test_same_row_appended_twice_counts_twice(spark):
    twice = normalize.normalise(edge.export(spark, edge.ROWS[:1] * 2))
    assert aggregates.bank_balance(twice).first().balance == Decimal("100.00")
    balances = sorted(r.balance for r in timeline.running_balance(twice).collect())
    assert balances == [Decimal("50.00"), Decimal("100.00")]


def test_stored_text_of_numeric_amounts(spark):
    legacy = spark.createDataFrame(
        [(1, "1.1.2024", "Ann", "Einzahlung", 50.0, "20:00"), (2, "1.1.2024", "Bob", "Einzahlung", 20.000000000004, None),
         (3, "1.1.2024", "Cy", "Einzahlung", None, "x"), (4, "1.1.2024", "Eve", "Einzahlung", float("nan"), "x")],
        "seq long, Datum string, Name string, Aktion string, Betrag double, Zeitstempel string",
    )
    text = {r.seq: r.Betrag for r in exports.to_stored_text(legacy).collect()}
    assert text[1] == "50.0" and text[2] == "20.000000000004" and text[3] is None
    amounts = {r.seq: (r.amount, r.amount_ok) for r in normalize.normalise(legacy).collect()}
    assert amounts[2] == (Decimal("20.00"), True)
    assert amounts[4] == (Decimal("0.00"), False)


def test_csv_export_reads_like_parquet(spark, scratch):
    csv_path = f"{scratch}/export.csv"
    parquet_path = f"{scratch}/export.parquet"
    export = edge.export(spark).withColumn("Notiz", F.lit("Tisch 2, hinten"))
    # Columns in another order in the CSV file: binding is by header name.
    export.select("Betrag", "Typ", "seq", "Zeit", "Datum", "Spieler", "Notiz").write.option("header", True).csv(csv_path)
    export.write.parquet(parquet_path)
    from_csv = normalize.ledger_from_exports(spark, [csv_path], fmt="csv")
    from_parquet = normalize.ledger_from_exports(spark, [parquet_path])
    assert _rows(from_csv) == _rows(from_parquet)
