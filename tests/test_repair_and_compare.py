"""Repaired cells and compared exports. All bookings are made up."""

from __future__ import annotations

import datetime as dt

from chipledger.operators import compare, repair
from chipledger.plans.jobs import recover_lost_bookings
from chipledger.sources.store import LedgerStore

from . import edge


def rows(spark, *cells):
    return edge.export(spark, [(i, *row) for i, row in enumerate(cells)])


def test_values_are_read_as_meant(spark):
    current = rows(
        spark,
        ("2024-03-01", "21:05:30", "KRÖSO ", "Einzahlung", " -1.234.567,8 "),
        ("1.3.2024", "21:05:60", "Bo", "Auszahlung", "1.234,56"),
        ("2024-13-01", "20:00", "bo", "Auszahlung", "1234,56"),
        ("01.03.2024", "00:00:10", "Ann", "Einzahlung", "0.000,00"),
        ("01.03.2024", None, None, None, "12.34,56"),
        (None, "x", "ann", "Einzahlung", None),
    )
    older = current.where("seq = 1").selectExpr("seq + 10 AS seq", "Datum", "'bO' AS Name", "Typ AS Aktion", "1.005D AS Betrag", "'3:4:05' AS Zeitstempel")
    roster = spark.createDataFrame([("Kröso",), ("Ann",), ("ANN",), ("Bo",), ("Bo",)], "account string")
    found = repair.repaired_ledger(current.unionByName(current.where("seq < 2")), older, roster).collect()
    minute = lambda *time: dt.datetime(2024, 3, 1, *time)
    assert sorted((r.seq, r.account, str(r.amount), str(r.net), r.ts, r.account_fixed, r.amount_fixed, r.ts_fixed) for r in found) == [
        (0, "Kröso", "-1234567.80", "-1234567.80", minute(21, 5), True, True, True),
        (1, "Bo", "1234.56", "-1234.56", minute(0, 0), False, True, False),
        (2, "Bo", "1234.56", "-1234.56", None, True, False, False),
        (3, "Ann", "0.00", "0.00", minute(0, 0), False, False, False),
        (4, None, "0.00", "0.00", minute(0, 0), False, False, False),
        (5, "ann", "0.00", "0.00", None, False, False, False),
        (11, "Bo", "1.01", "-1.01", minute(3, 4), True, False, True),
    ]


def test_swapping_exports_swaps_lost_and_added(spark, scratch):
    day = "01.03.2024"
    earlier = rows(spark, (day, "20:00", "Ann", "Einzahlung", "5"), (day, "20:01", "Bo", None, "6"), (day, None, "Cy", "Auszahlung", "7"), (day, "20:03", None, None, None))
    later = earlier.where("seq <> 0").selectExpr("seq + int(seq = 3) AS seq", "Datum", "nullif(Zeit, '20:01') AS Zeit", "Spieler || if(seq = 1, ' ', '') AS Spieler", "Typ", "Betrag")
    changes = lambda a, b: {tuple(row) for row in compare.compare_exports(a, b).collect()}
    assert changes(earlier.union(earlier), later) == {(0, "lost", None), (1, "edited", "Zeit,Spieler"), (3, "lost", None), (4, "added", None)}
    assert changes(later, earlier) == {(0, "added", None), (1, "edited", "Zeit,Spieler"), (3, "added", None), (4, "lost", None)}
    assert changes(earlier, earlier) == set()

    store = LedgerStore(f"{scratch}/lost")
    recover_lost_bookings(earlier.union(earlier), later, store)
    assert sorted(map(tuple, store.read(spark).collect())) == [(0, day, "20:00", "Ann", "Einzahlung", "5", None), (3, day, "20:03", None, None, None, None)]


def test_recovery_compares_the_exports_once(spark, scratch):
    earlier = rows(spark, ("01.03.2024", "20:00", "Ann", "Einzahlung", "5"), ("01.03.2024", "20:01", "Bo", None, "6"))
    found = recover_lost_bookings(earlier, earlier.where("seq = 1"), LedgerStore(f"{scratch}/lost"))
    assert [tuple(row) for row in found.collect()] == [(0, "lost", None)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
