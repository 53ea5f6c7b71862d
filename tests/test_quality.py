"""Name spellings and double-typed bookings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chipledger.operators import normalize, quality

from . import edge


def test_name_variants_group_case_space_and_unicode_form(spark):
    decomposed = "Kro\u0308so"
    rows = [
        (1, "01.03.2024", "20:00", "Kr\u00f6so", "Einzahlung", "10"),
        (2, "01.03.2024", "20:01", "kröso", "Einzahlung", "10"),
        (3, "01.03.2024", "20:02", "Kröso ", "Auszahlung", "5"),
        (4, "01.03.2024", "20:03", decomposed, "Einzahlung", "1"),
        (5, "01.03.2024", "20:04", "Ann", "Einzahlung", "1"),
        (6, "01.03.2024", "20:05", None, "Einzahlung", "1"),
    ]
    ledger = normalize.normalise(edge.export(spark, rows))
    got = {r.account: (r.name_key, r.bookings, r.spellings) for r in quality.name_variants(ledger).collect()}
    assert set(got) == {"Kr\u00f6so", "kr\u00f6so", "Kr\u00f6so ", decomposed}
    assert {v[0] for v in got.values()} == {"kr\u00f6so"}
    assert all(v[1] == 1 and v[2] == 4 for v in got.values())


def test_double_entries_ignore_exact_copies(spark):
    rows = [
        (1, "01.03.2024", "20:00", "Ann", "Einzahlung", "10"),
        (2, "01.03.2024", "20:00", "Ann", "Einzahlung", "10,00"),
        (3, "01.03.2024", "20:00", "Ann", "Einzahlung", "10"),
        (4, "01.03.2024", "20:00", "Bob", "Einzahlung", "10"),
        (4, "01.03.2024", "20:00", "Bob", "Einzahlung", "10"),
        (5, "01.03.2024", "20:00", "Cy", None, "5"),
        (6, "01.03.2024", "20:00", "Cy", None, "5"),
    ]
    ledger = normalize.normalise(edge.export(spark, rows))
    got = sorted((r.seq, r.entries) for r in quality.double_entries(ledger).collect())
    assert got == [(1, 3), (2, 3), (3, 3), (5, 2), (6, 2)]
    one = quality.double_entries(ledger).where("seq = 1").first()
    assert one.ts == dt.datetime(2024, 3, 1, 20, 0) and one.amount == Decimal("10.00")
