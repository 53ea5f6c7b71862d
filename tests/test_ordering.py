"""The parallel prefix scan against a brute-force single-machine version."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chipledger.operators import ordering
from chipledger.operators.ordering import ordered_scan
from chipledger.operators.timeline import balance_range_all, ledger_order, running_balance
from chipledger.sources.fs import materialise


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        hot = rng.random() < 0.4
        ts = None if rng.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 300))
        grp = "hot" if hot else rng.choice(["a", "b", "c", None])
        net = Decimal(rng.randrange(-50000, 50000)) / 100
        out.append((i, ts, grp, net))
    # exact copies of some rows
    out += [out[j] for j in range(0, n, 17)]
    return out


SCHEMA = "seq long, ts timestamp_ntz, grp string, net decimal(18,2)"


@pytest.fixture()
def many_partitions(spark):
    """Keep every range partition of a sort separate, as on large data."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _brute(rows, grouped: bool):
    """Sort in Python and number / sum sequentially."""
    def key(r):
        ts_key = (1, dt.datetime.min) if r[1] is None else (0, r[1])
        return ((r[2] is not None, r[2] or "") if grouped else (), ts_key, r[0])

    ordered = sorted(rows, key=key)
    out, last, pos, run = [], object(), 0, Decimal(0)
    for r in ordered:
        g = r[2] if grouped else None
        if g != last:
            pos, run, last = 0, Decimal(0), g
        pos += 1
        run += r[3]
        out.append((r[0], r[1], r[2], r[3], pos, run))
    return sorted(out, key=lambda x: (x[0], x[4]))


@pytest.mark.parametrize("rows_per_partition", [4_000_000, 37])
@pytest.mark.parametrize("partitions", [1, 7, 23])
@pytest.mark.parametrize("grouped", [False, True])
def test_scan_matches_brute_force(spark, many_partitions, partitions, grouped, rows_per_partition):
    rows = _rows(partitions, 600)
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    order = [F.col("ts").asc_nulls_last(), F.col("seq").asc()]
    got = ordered_scan(
        df,
        order,
        group=["grp"] if grouped else (),
        value="net",
        running="run",
        rows_per_partition=rows_per_partition,
    )
    got = sorted(((r.seq, r.ts, r.grp, r.net, r.position, r.run) for r in got.collect()), key=lambda x: (x[0], x[4]))
    assert got == _brute(rows, grouped)


def test_running_balance_laws(spark, many_partitions):
    rows = _rows(3, 900)
    ledger = spark.createDataFrame(rows, SCHEMA)
    balances = running_balance(ledger).collect()
    total = sum(r[3] for r in rows)
    last = max(balances, key=lambda r: ((r.ts is None), r.ts or dt.datetime.min, r.seq, r.balance))
    assert last.balance == total
    same = running_balance(ledger.repartition(11)).collect()
    assert sorted(tuple(r) for r in same) == sorted(tuple(r) for r in balances)
    extremes = balance_range_all(ledger.repartition(5)).first()
    assert extremes.low == min(r.balance for r in balances)
    assert extremes.high == max(r.balance for r in balances)


def test_scan_of_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ordered_scan(empty, ledger_order(), value="net", running="run").count() == 0


def test_parallel_scan_splits_a_hot_group(spark, many_partitions):
    """One group holding most rows is numbered across many tasks."""
    rows = [(i, None, "hot" if i % 10 else "cold", Decimal("1.00")) for i in range(5000)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(9)
    sorted_hot = df.where(F.col("grp") == "hot").orderBy("seq")
    assert sorted_hot.select(F.spark_partition_id()).distinct().count() > 1
    got = ordered_scan(df, [F.col("seq").asc()], group=["grp"], value="net", running="run")
    hot = got.where(F.col("grp") == "hot")
    assert sorted(r.position for r in hot.collect()) == list(range(1, 4501))
    assert hot.agg(F.max("run")).first()[0] == Decimal("4500.00")


def test_scan_of_wide_sums(spark, many_partitions):
    """Sums wider than 18 digits are carried exactly."""
    big = Decimal("12345678901234567890.12")
    rows = [(i, big if i % 2 else -big / 2) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, v decimal(28,2)").repartition(5)
    got = ordered_scan(df, [F.col("seq").asc()], value="v", running="run")
    run, want = {}, Decimal(0)
    for seq, v in rows:
        want += v
        run[seq] = want
    assert {r.seq: r.run for r in got.collect()} == run


def test_descending_order_with_many_range_partitions(spark, many_partitions):
    rows = _rows(5, 400)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("net").desc(), F.col("seq").asc()]
    got = ordered_scan(df, order, rows_per_partition=25)
    want = sorted(rows, key=lambda r: (-r[3], r[0]))
    assert [r.seq for r in got.orderBy("position").collect()] == [r[0] for r in want]


def test_the_scan_adds_up_the_money_column_itself(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ordering, "materialise", lambda df, name: stored.append(df.columns) or materialise(df, name))
    amounts = [None, Decimal("-0.01"), Decimal("9999999999999999.99"), Decimal("9999999999999999.99"), None, Decimal("-12.50")]
    for money in ("decimal(18,2)", "decimal(28,2)"):
        rows = spark.createDataFrame(list(enumerate(amounts)), f"seq long, net {money}")
        got = ordered_scan(rows, [F.col("seq").asc()], value="net", position=None, running="balance").orderBy("seq").collect()
        assert [r["net"] for r in got] == amounts
        assert [r["balance"] for r in got] == [sum((a or Decimal(0) for a in amounts[: i + 1]), Decimal(0)) for i in range(6)]
    assert stored == [["seq", "net", "_scan_pid", "_scan_idx", "_scan_run"]] * 2
