"""Hand-worked reigns, table load and open debts. All bookings are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chipledger.operators import debts, seating, standings

AS_OF = dt.datetime(2025, 6, 28, 12)


def ledger(spark, *rows):
    full = [(dt.datetime.fromisoformat(ts) if ts else None, account, action, Decimal(net)) for ts, account, action, net in rows]
    return spark.createDataFrame(full, "ts timestamp_ntz, account string, action string, net decimal(18,2)")


def test_a_reign_lasts_until_another_leads(spark):
    day = lambda number, account, profit, action="x": (f"2025-05-{number:02d} 20:00", account, action, -profit)
    rows = ledger(
        spark, day(1, "Bo", -5), day(2, "Ann", -5), day(5, "Cy", 1), day(6, "Ann", 6), day(7, "Dee", 50, "Bank Ausgabe"), day(8, "Ann", 3), day(9, "Bo", 9),
        day(10, "Ann", -1), (None, "Bo", "x", -99), day(11, None, 99),
    )
    found = standings.leader_reigns(rows, AS_OF).collect()
    # Ann leads as the first of two equals on the 2nd, 6th and 9th.
    assert sorted((r.started.day, r.ended.day, r.account, r.sessions, int(r.profit)) for r in found) == [
        (1, 1, "Bo", 1, -5), (2, 2, "Ann", 1, -5), (5, 5, "Cy", 1, 1), (6, 9, "Ann", 3, 4), (10, 10, "Bo", 1, 4),
    ]


def test_players_stay_until_their_last_minute(spark):
    at = lambda time, account, net, day="01": (f"2025-05-{day} {time}", account, "x", net)
    rows = ledger(
        spark, at("20:00", "Ann", 50), at("21:00", "Ann", -20), at("21:00", "Bo", 10), at("21:00", "Bo", 10), at("21:01", "Cy", 5), at("22:00", "Cy", -60),
        at("21:30", "Dee", -5), at("05:59", "Dee", 1, day="02"), at("06:00", "Eve", -3, day="02"),
    )
    found = {r.session_date.day: (r.peak_players, r.peak_at, str(r.peak_chips)) for r in seating.table_load(rows, AS_OF).collect()}
    assert found == {1: (2, dt.datetime(2025, 5, 1, 21), "55.00"), 2: (1, dt.datetime(2025, 5, 2, 6), "0.00")}


def test_payments_cover_the_oldest_debts(spark):
    rows = [("Ann", 1, "-10"), ("Ann", 2, "4"), ("Ann", 3, "-5"), ("Ann", 4, "-5"), ("Bo", 1, "-0.01"), ("Bo", 2, "-1"), ("Cy", 1, "-2")]
    sessions = spark.createDataFrame([(a, dt.date(2025, 5, d), Decimal(p)) for a, d, p in rows], "account string, session_date date, profit decimal(28,2)")
    noon = lambda day: dt.datetime(2025, 7, day, 12)
    paid = [("Ann", "4", noon(2)), ("Ann", "6", noon(3)), ("Ann", "6", noon(5)), ("Cy", "9", noon(1)), ("Dee", "9", noon(1))]
    split = [("Ann", "4", noon(2)), ("Ann", "1", noon(3)), ("Ann", "5", noon(3)), ("Ann", "6", noon(5)), ("Cy", "9", noon(1))]
    for payments in (paid, split):
        payments = spark.createDataFrame([(a, Decimal(m), t) for a, m, t in payments], "account string, amount decimal(18,2), paid_at timestamp_ntz")
        found = debts.open_debts(sessions, payments).collect()
        assert sorted((r.account, r.session_date.day, int(r.owed), int(r.paid), int(r.still_open), r.settled_at) for r in found) == [
            ("Ann", 1, 10, 10, 0, noon(3)), ("Ann", 3, 5, 5, 0, noon(5)), ("Ann", 4, 5, 1, 4, None), ("Bo", 2, 1, 0, 1, None), ("Cy", 1, 2, 2, 0, noon(1)),
        ]
