"""The hand-worked edge ledger and its expected results.

Fifteen invented bookings, each testing one rule: ties, the 06:00 session
cutoff, missing and unpadded times, seconds, a payout typed negative, a
thousands separator, null name and action, an impossible date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

AS_OF = dt.datetime(2024, 3, 2, 3, 0)
ROSTER = ["Ann", "Bob", "Cy", "Dörte", "Eve"]

# seq, Datum, Zeit, Spieler, Typ, Betrag
ROWS = [
    (1, "28.02.2024", "20:00", "Ann", "Einzahlung", "50"),
    (2, "28.02.2024", "20:00", "Bob", "Einzahlung", "120,50"),
    (3, "29.02.2024", "05:59", "Ann", "Auszahlung", "170.25"),
    (4, "29.02.2024", "06:00", "Cy", "Einzahlung", "100"),
    (5, "29.02.2024", "23:00", "Snacks", "Bank Ausgabe", "15"),
    (6, "01.03.2024", None, "Cy", "Auszahlung", "50"),
    (7, "1.3.2024", "21:5", "Bob", "Bank Einnahme", "10"),
    (8, "01.03.2024", "21:30:15", "Dörte", "Einzahlung", "0,01"),
    (9, "01.03.2024", "22:00", "Ann", "AUSZAHLUNG", "-20"),
    (10, "01.03.2024", "22:10", "Guest", "Einzahlung", "30"),
    (11, "01.03.2024", "22:20", "Bob", "Einzahlung", "1.234,56"),
    (12, "02.03.2024", "01:00", "Ann", "Einzahlung", "45"),
    (13, "02.03.2024", "01:30", None, "Einzahlung", "7"),
    (14, "02.03.2024", "02:00", "Bob", None, "5"),
    (15, "31.02.2024", "20:00", "Eve", "Einzahlung", "100"),
]

SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["Datum", "Zeit", "Spieler", "Typ", "Betrag"]]
)

# Expected per row: ts, net, session_date, all-time balance.
EXPECTED = {
    1: ("2024-02-28 20:00", "50.00", "2024-02-28", "50.00"),
    2: ("2024-02-28 20:00", "120.50", "2024-02-28", "170.50"),
    3: ("2024-02-29 05:59", "-170.25", "2024-02-28", "0.25"),
    4: ("2024-02-29 06:00", "100.00", "2024-02-29", "100.25"),
    5: ("2024-02-29 23:00", "-15.00", "2024-02-29", "85.25"),
    6: ("2024-03-01 00:00", "-50.00", "2024-02-29", "35.25"),
    7: ("2024-03-01 21:05", "10.00", "2024-03-01", "45.26"),
    8: ("2024-03-01 00:00", "0.01", "2024-02-29", "35.26"),
    9: ("2024-03-01 22:00", "-20.00", "2024-03-01", "25.26"),
    10: ("2024-03-01 22:10", "30.00", "2024-03-01", "55.26"),
    11: ("2024-03-01 22:20", "0.00", "2024-03-01", "55.26"),
    12: ("2024-03-02 01:00", "45.00", "2024-03-01", "100.26"),
    13: ("2024-03-02 01:30", "7.00", "2024-03-01", "107.26"),
    14: ("2024-03-02 02:00", "5.00", "2024-03-01", "112.26"),
    15: (None, "100.00", "2024-03-02", "212.26"),
}


def export(spark, rows=None, schema=None):
    return spark.createDataFrame(rows if rows is not None else ROWS, schema or SCHEMA)


def roster(spark):
    return spark.createDataFrame([(n,) for n in ROSTER], "account string")
