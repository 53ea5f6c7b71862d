"""Parsers against a plain-Python statement of the rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.functions.parsing import amount_text_value, timestamp_and_flag

LIMIT = Decimal("1e16")


def amount_rule(text):
    if text is None:
        return None
    cleaned = text.replace(",", ".").strip(" \t\n\r\f")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return None
    try:
        value = Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(value) >= LIMIT else value


def timestamp_rule(date_text, time_text):
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", date_text or "")
    if not m:
        return None, False
    day, month, year = (int(x) for x in m.groups())
    try:
        base = dt.datetime(year, month, day)
    except ValueError:
        return None, False
    t = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})", time_text or "")
    if t and int(t[1]) <= 23 and int(t[2]) <= 59:
        return base.replace(hour=int(t[1]), minute=int(t[2])), True
    return base, False


digits = st.text("0123456789", min_size=0, max_size=6)
amount_texts = st.one_of(
    st.none(),
    st.builds(
        lambda pre, sign, a, sep, b, exp, post: f"{pre}{sign}{a}{sep}{b}{exp}{post}",
        st.sampled_from(["", " ", "\t", "\n"]),
        st.sampled_from(["", "-", "+", "--"]),
        digits,
        st.sampled_from(["", ".", ",", ".."]),
        digits,
        st.sampled_from(["", "e3", "E-2", "e", "e+20"]),
        st.sampled_from(["", " ", "€", "\n", "x"]),
    ),
    st.text(" 0123456789.,-+eE€abcnaif\n", max_size=8),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_texts, min_size=1, max_size=40))
def test_amount_parsing_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in df.select("i", amount_text_value(F.col("t")).alias("a")).collect()}
    assert got == {i: amount_rule(t) for i, t in enumerate(texts)}


two = st.text("0123456789", min_size=0, max_size=3)
date_texts = st.one_of(
    st.none(),
    st.builds(lambda d, m, y, tail: f"{d}.{m}.{y}{tail}", two, two, st.text("0123456789", min_size=2, max_size=5),
              st.sampled_from(["", "\n", " ", "x"])),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.day}.{d.month}.{d.year:04d}"),
)
time_texts = st.one_of(
    st.none(),
    st.builds(lambda h, m, tail: f"{h}:{m}{tail}", two, two, st.sampled_from(["", ":00", "\n", " "])),
    st.sampled_from(["spät", "9pm", "21 Uhr", "", "24:00", "23:59"]),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(date_texts, time_texts), min_size=1, max_size=40))
def test_timestamp_parsing_follows_the_rule(spark, pairs):
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(pairs)], "i int, d string, t string")
    ts, ok = timestamp_and_flag(F.col("d"), F.col("t"))
    got = {r.i: (r.ts, r.ok) for r in df.select("i", ts.alias("ts"), ok.alias("ok")).collect()}
    assert got == {i: timestamp_rule(d, t) for i, (d, t) in enumerate(pairs)}
