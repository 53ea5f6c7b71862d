"""The bank's running balance and the chart data built on it.

The running balance follows the whole ledger in time order (undated rows
last, ties by ``seq``), before any scope: a scope selects rows but never
restarts the balance. Computing that for a narrow scope does not need the
running sum of the whole ledger: the balance of a scoped row is the sum of
everything ordered before the scope (one aggregate pass, no shuffle of ledger
rows) plus a running sum over the scoped rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timescopes as ts_
from ..functions.money import total
from ..schema import TOTAL
from ..sources.fs import materialise
from . import aggregates, filters
from .ordering import ordered_scan, sort_partitions

def ledger_order() -> list:
    """Ledger order: oldest first, undated rows last, ties by booking number."""
    return [F.col("ts").asc_nulls_last(), F.col("seq").asc()]


def running_balance(ledger: DataFrame) -> DataFrame:
    """``seq, ts, net, balance`` for every row; tied rows get distinct,
    consecutive balances."""
    rows = ledger.select("seq", "ts", "net")
    return ordered_scan(rows, ledger_order(), value="net", position=None, running="balance")


def _scope_bounds(scope, as_of, start, end):
    """(first, after, undated_in) of a time scope; None for every row."""
    if scope is None or scope == "all":
        return None
    if scope == "session":
        first, after = ts_.session_bounds(as_of)
        return first, after, as_of.hour >= 6
    if scope == "month":
        first, after = ts_.month_bounds(as_of)
        return first, after, False
    if scope == "range":
        first, after = ts_.date_bounds(*ts_.chosen_range(as_of, start, end))
        return first, after, False
    raise ValueError(f"unknown scope {scope!r}")


def balance_timeline(
    ledger: DataFrame,
    scope: str | None,
    as_of: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """``position, seq, ts, balance`` of the rows in scope, in ledger order,
    with the all-time running balance."""
    bounds = _scope_bounds(scope, as_of, start, end)
    if bounds is None:
        scanned = ordered_scan(
            ledger.select("seq", "ts", "net"), ledger_order(), value="net", running="balance"
        )
        return scanned.select("position", "seq", "ts", "balance")

    first, after, undated_in = bounds
    ts = F.col("ts")
    lo, hi = ts_.ntz_literal(first), ts_.ntz_literal(after)
    # Rows of the ledger that sort before the scope, and (for undated rows in
    # scope) the dated rows that sort after the range but before them.
    before, later = ledger.agg(
        F.coalesce(F.sum(F.when(ts < lo, F.col("net"))), F.lit(0)).cast(TOTAL),
        F.coalesce(F.sum(F.when(ts >= hi, F.col("net"))), F.lit(0)).cast(TOTAL),
    ).first()
    scoped = filters.apply_scope(ledger, scope, as_of, start, end).select("seq", "ts", "net")
    scanned = ordered_scan(scoped, ledger_order(), value="net", running="_in_scope")
    offset = F.lit(Decimal(before)) + F.when(ts.isNull(), F.lit(Decimal(later))).otherwise(F.lit(Decimal(0)))
    return scanned.select(
        "position", "seq", "ts", total(F.col("_in_scope") + offset).alias("balance")
    )


def _padded(df: DataFrame) -> DataFrame:
    """Add chart padding: 10 % of the spread, or 10 when the spread is zero."""
    spread = F.col("high") - F.col("low")
    pad = F.when(spread == 0, F.lit(Decimal(10))).otherwise(spread * F.lit(Decimal("0.1")))
    return df.where(F.col("low").isNotNull()).select(
        total(F.col("low")).alias("low"),
        total(F.col("high")).alias("high"),
        (F.col("low") - pad).cast("double").alias("padded_low"),
        (F.col("high") + pad).cast("double").alias("padded_high"),
    )


def balance_range(timeline: DataFrame) -> DataFrame:
    """Lowest and highest balance of a timeline with padding; no row when the
    timeline is empty."""
    return _padded(timeline.agg(F.min("balance").alias("low"), F.max("balance").alias("high")))


def _partition_extremes():
    """Per partition of sorted rows: total, lowest and highest running sum.

    Built by a factory so the function ships to Python workers by value."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        running = 0
        low = high = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cents = batch.column("_cents").to_numpy(zero_copy_only=False)
            if int(np.abs(cents).max()) * len(cents) + abs(running) < 2**62:
                prefix = np.cumsum(cents.astype(np.int64)) + np.int64(running)
            else:
                prefix = np.cumsum(cents.astype(object)) + running
            running = int(prefix[-1])
            low = int(prefix.min()) if low is None else min(low, int(prefix.min()))
            high = int(prefix.max()) if high is None else max(high, int(prefix.max()))
        if low is not None:
            dec = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId()], pa.int32()),
                    pa.array([running], dec),
                    pa.array([low], dec),
                    pa.array([high], dec),
                ],
                names=["pid", "total", "low", "high"],
            )

    return summarise


def balance_range_all(ledger: DataFrame) -> DataFrame:
    """Lowest and highest all-time running balance, with padding.

    Needs no per-row balances: one sorted pass yields, per partition, its
    total and the extremes of its local running sum; the global extremes are
    those plus the partition's offset. The summary has one row per partition,
    so the final window over it runs on a table bounded by the partition
    count.
    """
    rows = ledger.select("ts", "seq", (F.col("net") * 100).cast("long").alias("_cents"))
    # The sort samples its input and then reads it again; keep it once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    dec = T.DecimalType(38, 0)
    ordered = rows.repartitionByRange(sort_partitions(rows), *ledger_order()).sortWithinPartitions(*ledger_order())
    summary = ordered.mapInArrow(
        _partition_extremes(),
        T.StructType(
            [
                T.StructField("pid", T.IntegerType()),
                T.StructField("total", dec),
                T.StructField("low", dec),
                T.StructField("high", dec),
            ]
        ),
    )
    summary = materialise(summary, "balance-extremes")
    rows.unpersist()
    earlier = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    shifted = summary.select(
        "low", "high", F.coalesce(F.sum("total").over(earlier), F.lit(0).cast(dec)).alias("offset")
    )
    extremes = shifted.agg(
        (F.min(F.col("low") + F.col("offset")) / 100).alias("low"),
        (F.max(F.col("high") + F.col("offset")) / 100).alias("high"),
    )
    return _padded(extremes)


def session_closing_balance(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Bank balance at the end of each session, and its number of bookings.

    Sessions are consecutive ``ts`` ranges and undated rows sort last, so the
    balance after a session's last booking is the running total of session
    sums: one aggregation to a row per session, then the scan over that
    (small) table.
    """
    dated = aggregates.with_session_date(ledger.where(F.col("ts").isNotNull()), as_of)
    per_session = dated.groupBy("session_date").agg(
        F.sum("net").alias("_net"), F.count(F.lit(1)).alias("bookings")
    )
    scanned = ordered_scan(
        per_session, [F.col("session_date").asc()], value="_net", position=None, running="closing_balance", summed=True
    )
    return scanned.select("session_date", "closing_balance", F.col("bookings").cast("long").alias("bookings"))
