"""Booking requests: validation, Berlin stamping across clock changes, alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chipledger.operators import bookings, normalize

# seq, account, action, amount, requested_at (UTC); invented requests.
REQUESTS = [
    (1, "Ann", "Einzahlung", Decimal("10.00"), dt.datetime(2024, 1, 15, 23, 30, 45)),
    (2, "Bob", "Bank Einnahme", Decimal("10.00"), dt.datetime(2024, 3, 31, 1, 0, 0)),
    (3, "Snacks", "Bank Ausgabe", Decimal("12.50"), dt.datetime(2024, 10, 27, 0, 30, 0)),
    (4, " ", "Auszahlung", Decimal("5.00"), dt.datetime(2024, 10, 27, 1, 30, 0)),
    (5, "", "Einzahlung", Decimal("0.00"), dt.datetime(2024, 1, 15, 12, 0, 0)),
    (6, None, "Einzahlung", Decimal("5.00"), dt.datetime(2024, 1, 15, 12, 0, 0)),
    (7, "Cy", "Bank Ausgabe", Decimal("0.00"), dt.datetime(2024, 1, 15, 12, 0, 0)),
    (8, "Cy", "Einzahlung", None, dt.datetime(2024, 1, 15, 12, 0, 0)),
    (9, "Cy", "Storno", Decimal("5.00"), dt.datetime(2024, 1, 15, 12, 0, 0)),
    (10, "Dörte", "Bank Einnahme", Decimal("12.34"), dt.datetime(2024, 7, 1, 18, 59, 59, 999999)),
    (11, "Eve", "einzahlung", Decimal("5.00"), dt.datetime(2024, 1, 15, 12, 0, 0)),
]
SCHEMA = "seq long, account string, action string, amount decimal(18,2), requested_at timestamp_ntz"


@pytest.fixture(scope="module")
def validated(spark):
    return bookings.validate_bookings(spark.createDataFrame(REQUESTS, SCHEMA))


def test_reject_reasons(validated):
    got = {r.seq: r.reject_reason for r in validated.collect()}
    assert got == {
        1: None, 2: None, 3: None, 4: None, 5: "missing_name", 6: "missing_name",
        7: "bad_amount", 8: "bad_amount", 9: "unknown_action", 10: None, 11: "unknown_action",
    }
    assert bookings.accepted(validated).count() + bookings.rejected(validated).count() == len(REQUESTS)


def test_stamping_follows_zone_rules(validated):
    got = {r.seq: (r.Datum, r.Zeit, r.Betrag) for r in bookings.build_bookings(bookings.accepted(validated)).collect()}
    assert got[1] == ("16.01.2024", "00:30", "10.00")
    assert got[2] == ("31.03.2024", "03:00", "10.00")
    assert got[3] == ("27.10.2024", "02:30", "12.50")
    assert got[4] == ("27.10.2024", "02:30", "5.00")
    assert got[10] == ("01.07.2024", "20:59", "12.34")


def test_alert_messages(validated):
    got = {r.seq: (r.title, r.message, r.tag) for r in bookings.bank_alerts(bookings.accepted(validated)).collect()}
    assert got == {
        2: ("Bank Einnahme", "Bob: 10.0€", "moneybag"),
        3: ("Bank Ausgabe", "Snacks: 12.5€", "chart_with_downwards_trend"),
        10: ("Bank Einnahme", "Dörte: 12.34€", "moneybag"),
    }


def test_intake_rows_blank_for_rejects(validated):
    got = {r.seq: r for r in bookings.intake_rows(validated).collect()}
    assert got[5].Datum is None and got[5].Betrag is None and got[5].reject_reason == "missing_name"
    assert got[4].Spieler == " " and got[4].Typ == "Auszahlung"


def test_stamped_rows_round_trip(validated):
    stamped = bookings.build_bookings(bookings.accepted(validated))
    ledger = {r.seq: r for r in normalize.normalise(stamped).collect()}
    assert ledger[1].ts == dt.datetime(2024, 1, 16, 0, 30) and ledger[1].amount == Decimal("10.00")
    assert ledger[3].net == Decimal("-12.50")
    assert all(r.ts_ok and r.amount_ok for r in ledger.values())


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_results_do_not_depend_on_the_session_zone(spark, zone):
    from chipledger.operators import filters, timeline

    from . import edge

    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, zone)
    try:
        validated = bookings.validate_bookings(spark.createDataFrame(REQUESTS, SCHEMA))
        got = {r.seq: (r.Datum, r.Zeit) for r in bookings.build_bookings(bookings.accepted(validated)).collect()}
        assert got[2] == ("31.03.2024", "03:00") and got[3] == ("27.10.2024", "02:30")
        ledger = normalize.normalise(edge.export(spark))
        assert sorted(r.seq for r in filters.current_session(ledger, edge.AS_OF).collect()) == [7, 9, 10, 11, 12, 13, 14]
        balances = {r.seq: str(r.balance) for r in timeline.running_balance(ledger).collect()}
        assert balances == {s: e[3] for s, e in edge.EXPECTED.items()}
    finally:
        spark.conf.set(key, before)
