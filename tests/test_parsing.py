"""Amount and time parsing on dirty sheet text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chipledger.functions.parsing import amount_text_value, timestamp_and_flag

AMOUNTS = [
    ("20", "20.00"), (" 20", "20.00"), ("50 ", "50.00"), ("120,50", "120.50"), ("-20", "-20.00"),
    ("1e3", "1000.00"), ("+5", "5.00"), (".5", "0.50"), ("5.", "5.00"), ("12.345", "12.35"),
    ("-12.345", "-12.35"), ("1.234,56", None), ("1,2,3", None), ("--5", None), ("5d", None),
    ("nan", None), ("inf", None), ("12€", None), ("abc", None), ("", None), (" ", None),
    ("zehn", None), ("n/a", None), ("9999999999999999.99", "9999999999999999.99"), ("1e16", None), (None, None),
]


def test_amount_text(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "t string")
    got = [r[0] for r in df.select(amount_text_value(F.col("t"))).collect()]
    assert got == [None if e is None else Decimal(e) for _, e in AMOUNTS]


TIMES = [
    ("1.3.2024", "21:5", "2024-03-01 21:05", True),
    ("01.03.2024", "00:00", "2024-03-01 00:00", True),
    ("01.03.2024", "21:30:15", "2024-03-01 00:00", False),
    ("01.03.2024", "24:00", "2024-03-01 00:00", False),
    ("01.03.2024", "12:60", "2024-03-01 00:00", False),
    ("01.03.2024", "spät", "2024-03-01 00:00", False),
    ("01.03.2024", " 21:00", "2024-03-01 00:00", False),
    ("01.03.2024", None, "2024-03-01 00:00", False),
    ("29.02.2024", "23:59", "2024-02-29 23:59", True),
    ("29.02.2023", "20:00", None, False),
    ("31.02.2024", "20:00", None, False),
    ("2024-03-12", "20:00", None, False),
    ("12.03.24", "20:00", None, False),
    (" 1.3.2024", "20:00", None, False),
    ("1.3.0000", "20:00", None, False),
    (None, "20:00", None, False),
    ("", "", None, False),
]


@pytest.mark.parametrize("date_text,time_text,ts,ok", TIMES)
def test_timestamps(spark, date_text, time_text, ts, ok):
    df = spark.createDataFrame([(date_text, time_text)], "d string, t string")
    parsed, flag = timestamp_and_flag(F.col("d"), F.col("t"))
    row = df.select(parsed.alias("ts"), flag.alias("ok")).first()
    assert row.ts == (None if ts is None else dt.datetime.fromisoformat(ts))
    assert row.ok is ok


def test_double_amount_text_matches_shortest_repr(spark):
    from pyspark.sql import types as T

    from chipledger.functions.parsing import number_text

    values = [50.0, 20.000000000004, 33.333333, -3365.77, 0.0, -0.0, 1e7, 12345678.5, 9999999999999998.0,
              1e16, 1.5e16, 0.001, 0.00015, 0.0001, 1e-05, 1.25e-07, 123456789012.25, float("nan"),
              float("inf"), float("-inf")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.t for r in df.select("i", number_text(F.col("v"), T.DoubleType()).alias("t")).collect()}
    assert got == {i: repr(v) for i, v in enumerate(values)}


def test_first_and_last_valid_times(spark):
    texts = [("01.01.0001", "0:0"), ("31.12.9999", "23:59"), ("1.1.0000", "1:1"), ("29.2.2023", "1:1"), ("1.3.2024", "24:00"), ("1.3.2024", "9:60"), ("1.3.2024 ", "9:5"), ("1.3.2024", "09:5"), (None, "1:1")]
    ts, ok = timestamp_and_flag(F.col("d"), F.col("t"))
    found = spark.createDataFrame(texts, "d string, t string").select(ts.cast("string"), ok).collect()
    assert [tuple(row) for row in found] == [
        ("0001-01-01 00:00:00", True), ("9999-12-31 23:59:00", True), (None, False), (None, False), ("2024-03-01 00:00:00", False),
        ("2024-03-01 00:00:00", False), (None, False), ("2024-03-01 09:05:00", True), (None, False),
    ]
