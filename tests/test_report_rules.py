"""Hand-worked cases of rules that reports share. All bookings are made up."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from chipledger.operators import aggregates, filters, form, quality, settlement, transfers

AS_OF = dt.datetime(2025, 6, 28, 12)
SCHEMA = "seq long, ts timestamp_ntz, account string, action string, amount decimal(18,2), net decimal(18,2), ts_ok boolean, amount_ok boolean"


def ledger(spark, *rows):
    """Rows of ``(time, account, net)``, optionally with both flags."""
    full = []
    for i, (ts, account, net, *ok) in enumerate(rows):
        ts = dt.datetime.fromisoformat(ts) if ts else None
        action = "Einzahlung" if net > 0 else "Auszahlung"
        full.append((i, ts, account, action, abs(Decimal(net)), Decimal(net), *(ok or (True, True))))
    return spark.createDataFrame(full, SCHEMA)


def test_either_bound_of_a_date_range(spark):
    rows = ledger(spark, *[(f"2025-05-{day:02d} 12:00", "Ann", 1) for day in range(1, 21)])
    days = lambda **bounds: sorted(row.ts.day for row in filters.date_range(rows, AS_OF, **bounds).collect())
    noon = dt.datetime(2025, 5, 12, 12)
    assert sorted(row.ts.day for row in filters.date_range(rows, noon, end=dt.date(2025, 5, 10)).collect()) == [5, 6, 7, 8, 9, 10]
    with pytest.raises(ValueError, match="start"):
        days(end=dt.date(2025, 5, 10))
    assert days(start=dt.date(2025, 5, 10)) == [10]
    assert days(start=dt.date(2025, 5, 10), end=dt.date(2025, 5, 12)) == [10, 11, 12]
    assert days() == []


def test_unreadable_bookings_are_no_double_entries(spark):
    rows = ledger(
        spark, ("2025-05-01 00:00", "Ann", 5, False, True), ("2025-05-01 00:00", "Ann", 5, False, True),
        ("2025-05-02 20:00", "Bo", 5), ("2025-05-02 20:00", "Bo", 5), ("2025-05-02 20:01", "Bo", 5),
    )
    assert sorted(row.seq for row in quality.double_entries(rows).collect()) == [2, 3]


def test_an_evening_past_month_end_counts_once(spark):
    rows = ledger(spark, ("2025-05-31 23:00", "Ann", 10), ("2025-06-01 02:00", "Ann", -4), ("2025-06-01 20:00", "Ann", 1))
    found = {(str(r.month), r.bookings, r.sessions, int(r.deposited), int(r.paid_out)) for r in aggregates.player_activity(rows, AS_OF).collect()}
    assert found == {("2025-05-01", 2, 1, 10, 4), ("2025-06-01", 1, 1, 1, 0)}


def test_settlement_covers_the_day_after_the_last_booking(spark):
    roster = spark.createDataFrame([("Ann",), ("Bo",)], "account string")
    rows = ledger(
        spark, ("2025-06-01 20:00", "Ann", 10), ("2025-06-01 21:00", "Guest", 99), ("2025-06-02 01:00", "Ann", 5),
        ("2025-06-03 20:00", "Bo", 7), ("2025-06-05 20:00", "Bo", -9), (None, "Ann", 50),
    )
    found = {(r.day.day, r.account, int(r.owed)) for r in settlement.settlement_by_day(rows, roster).collect()}
    assert found == {(1, "Ann", 10), (2, "Ann", 15), (3, "Ann", 5), (3, "Bo", 7)}
    totals = aggregates.settlement_totals(rows, roster, dt.datetime(2025, 6, 2, 3)).collect()
    assert [(r.account, int(r.profit)) for r in totals] == [("Ann", -15)]


def sessions(spark, *rows):
    return spark.createDataFrame([(a, dt.date(2025, 1, day), Decimal(p)) for a, day, p in rows], "account string, session_date date, profit decimal(28,2)")


def test_debts_meet_profits_in_order_of_size(spark):
    found = transfers.session_transfers(sessions(
        spark, ("Ann", 1, "-50"), ("Bo", 1, "-30"), ("Cy", 1, "-30"), ("Dee", 1, "60"), ("Eve", 1, "20"), ("Flo", 1, "-0.01"), ("Gus", 1, "0.01"),
        ("Ann", 2, "10"), ("Bo", 2, "10"), ("Cy", 3, "-10"), ("Ann", 3, "10"), ("Bo", 4, "0"),
    ))
    assert sorted(((r.session_date.day, r.payer or "", r.payee or "", str(r.amount)) for r in found.collect())) == [
        (1, "Ann", "Dee", "50.00"), (1, "Bo", "Dee", "10.00"), (1, "Bo", "Eve", "20.00"), (1, "Cy", "", "29.99"), (1, "Cy", "Gus", "0.01"),
        (2, "", "Ann", "10.00"), (2, "", "Bo", "10.00"), (3, "Cy", "Ann", "10.00"),
    ]


def test_everyone_pays_and_gets_the_exact_sum(spark):
    draw = random.Random(4)
    rows = [(f"p{i}", day, str(draw.randint(-5, 5))) for i in range(80) for day in (1, 2, 3)]
    found = transfers.session_transfers(sessions(spark, *rows)).collect()
    sums = Counter()
    for r in found:
        sums[r.payer, r.session_date.day] -= r.amount
        sums[r.payee, r.session_date.day] += r.amount
    assert {key: total for key, total in sums.items() if key[0] and total} == {(a, day): int(p) for a, day, p in rows if int(p)}
    for day in (1, 2, 3):
        own = [r for r in found if r.session_date.day == day]
        assert not (any(r.payer is None for r in own) and any(r.payee is None for r in own))


def test_streaks_and_falls(spark):
    found = form.player_form(sessions(
        spark, ("Ann", 1, "10"), ("Ann", 2, "0"), ("Ann", 9, "-30"), ("Ann", 10, "5"), ("Ann", 11, "-1"), ("Ann", 12, "-1"), ("Bo", 3, "7"),
        ("Cy", 1, "-5"), ("Cy", 2, "-6"),
    ))
    assert {r.account: (r.sessions, r.longest_gain, r.longest_loss, r.current_run, str(r.deepest_fall)) for r in found.collect()} == {
        "Ann": (6, 2, 2, -2, "30.00"), "Bo": (1, 1, 0, 1, "0.00"), "Cy": (2, 0, 2, -2, "11.00"),
    }


def test_slips_are_measured_by_the_median(spark):
    rows = ledger(
        spark, *[("2025-05-01 20:00", "Ann", x) for x in (1, 2, 3, 25, -24)], ("2025-05-01 20:00", "Bo", 5), ("2025-05-01 20:00", "Bo", 50),
        ("2025-05-01 20:00", "Cy", 2), ("2025-05-01 20:00", "Cy", 2), ("2025-05-01 20:00", "Cy", -20), ("2025-05-01 20:00", "Cy", 99, True, False),
    )
    assert {(r.account, int(r.amount), str(r.typical)) for r in quality.amount_slips(rows).collect()} == {("Cy", 20, "2.000")}
    assert {r.account: str(r.typical) for r in quality.typical_amounts(rows).collect()} == {"Ann": "3.000", "Bo": "27.500", "Cy": "11.000"}


def test_a_booking_is_missed_two_dates_late(spark):
    roster = spark.createDataFrame([("Ann",)], "account string")
    rows = ledger(
        spark, ("2025-05-01 20:00", "Ann", 1), ("2025-05-02 20:00", "Bo", 2), ("2025-05-01 21:00", "Ann", 4), ("2025-05-03 01:00", "Bo", 8),
        ("2025-05-01 22:00", "Ann", 16), ("2025-05-02 22:00", "Ann", 32), (None, "Ann", 64), ("2025-04-30 22:00", "Ann", -128), ("2025-05-01 23:00", "Bo", 3),
    )
    total = settlement.missed_totals(settlement.missed_bookings(rows, roster)).collect()
    assert [(r.account, r.bookings, r.first_day.day, r.last_day.day, int(r.profit)) for r in total] == [("Ann", 2, 30, 1, 112)]
