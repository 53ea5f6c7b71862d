"""Global row numbers and running sums that scale past one partition.

``row_number()`` or ``sum(...) OVER (ORDER BY …)`` without ``PARTITION BY``
makes Spark move every row into a single task, and a window partitioned by a
low-cardinality key (a month, a day) puts a whole hot group into one task.
:func:`ordered_scan` computes the same numbers as a parallel prefix scan:

1. a global sort (range partitioning: Spark samples the sort keys, so
   partitions stay balanced however skewed the keys are);
2. one Arrow-batched pass per partition that numbers the rows and sums the
   value locally, restarting at group boundaries (``mapInArrow``; numpy
   vectorised, no per-row Python);
3. that result written once as a table in the shared checkpoint folder, so
   the two passes that follow read the same rows even if executors are lost;
4. per-partition tallies, turned into offsets for the groups that continue
   from an earlier partition. At most one group per partition continues, so
   the offset table has at most one row per partition: a proven bound, which
   makes broadcasting it safe;
5. a broadcast join adding the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TOTAL
from ..sources.fs import materialise

_PID = "_scan_pid"
_IDX = "_scan_idx"
_RUN = "_scan_run"
_OFF_N = "_scan_off_n"
_OFF_S = "_scan_off_s"

# Sums of int64 cents stay exact below this bound; beyond it the scan falls
# back to Python integers for that batch.
_SAFE_CENTS = 2**62

# Rows per range partition of the global sort (a few hundred MB of narrow
# rows); more rows than the session's shuffle partitions can hold at this
# size get more range partitions.
ROWS_PER_SORT_PARTITION = 4_000_000


def _local_scan(group: Sequence[str], value: str | None):
    """Per-partition numbering and running sum over already sorted rows."""

    def cents_of(column: pa.Array) -> np.ndarray:
        """Whole cents of a ``DECIMAL(p,2)`` column, null as zero: 64-bit integers up
        to 18 digits, Python integers beyond."""
        # Arrow stores a decimal as the low and the high half of a 128-bit integer.
        halves = np.frombuffer(column.buffers()[1], dtype="<i8", count=2 * (column.offset + len(column)))
        low, high = halves[2 * column.offset :: 2], halves[2 * column.offset + 1 :: 2]
        cents = low if column.type.precision <= 18 else high.astype(object) * 2**64 + low.view("<u8").astype(object)
        return np.where(column.is_valid().to_numpy(zero_copy_only=False), cents, 0) if column.null_count else cents

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry_idx = 0
        carry_run = 0
        carry_key = None
        first = True
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            new = np.zeros(n, dtype=bool)
            if group:
                keys = [pd.Series(batch.column(g).to_pandas(), dtype=object) for g in group]
                for j, s in enumerate(keys):
                    prev = s.shift(1)
                    prev.iloc[0] = None if carry_key is None else carry_key[j]
                    same = (s == prev) | (s.isna() & prev.isna())
                    new |= ~same.to_numpy(dtype=bool)
                carry_key = [s.iloc[-1] for s in keys]
            if first:
                new[0] = True
                first = False
            elif not group:
                new[0] = False
            seg = np.cumsum(new) - 1
            starts = np.flatnonzero(new)
            continuing = seg < 0
            start_of_row = np.where(continuing, 0, starts[np.maximum(seg, 0)] if len(starts) else 0)
            rows = np.arange(n, dtype=np.int64)
            pos = rows - start_of_row + 1 + np.where(continuing, carry_idx, 0)
            columns = list(batch.columns) + [
                pa.array(np.full(n, pid, dtype=np.int32), pa.int32()),
                pa.array(pos.astype(np.int64), pa.int64()),
            ]
            names = list(batch.schema.names) + [_PID, _IDX]
            if value is not None:
                values = cents_of(batch.column(value))
                exact = values.dtype != object and int(np.abs(values).max()) * n + abs(carry_run) < _SAFE_CENTS
                if exact:
                    c = np.cumsum(values.astype(np.int64))
                    zero = np.int64(0)
                else:
                    c = np.cumsum(values.astype(object))
                    zero = 0
                before = np.where(start_of_row > 0, c[np.maximum(start_of_row - 1, 0)], zero)
                run = c - before + np.where(continuing, carry_run, zero)
                carry_run = int(run[-1])
                if exact:
                    run_array = pa.array(run.astype(np.int64), pa.int64()).cast(pa.decimal128(38, 0))
                else:
                    run_array = pa.array([int(x) for x in run], pa.decimal128(38, 0))
                # The same digits read as money, which spares a division per row.
                columns.append(pa.Array.from_buffers(pa.decimal128(38, 2), n, run_array.buffers()))
                names.append(_RUN)
            carry_idx = int(pos[-1])
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scan


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column],
    *,
    group: Sequence[str] = (),
    value: str | None = None,
    position: str | None = "position",
    running: str | None = None,
    rows_per_partition: int = ROWS_PER_SORT_PARTITION,
    summed: bool = False,
) -> DataFrame:
    """Add ``position`` (1..n) and optionally a running sum of ``value``.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)`` and
    ``sum(value) OVER (… ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)``,
    without funnelling a group (or the whole table) through one task.
    ``value`` must be a cents-scale money column (``DECIMAL(p,2)``); the
    running sum is returned as ``DECIMAL(28,2)``. Amounts of up to 18 digits
    are summed as 64-bit integers (exact, with an overflow guard), wider sums
    as Python integers.

    Every input takes this path. Only the number of range partitions follows
    the row count: at least the session's shuffle partitions, and more where
    these would hold over ``rows_per_partition`` rows each. An input that is
    already ``summed`` (one row per account, date or amount) or stored is quick
    to read again: it is neither kept nor counted, and adaptive execution merges
    its small partitions.
    """
    group = list(group)
    if value is not None:
        vtype = df.schema[value].dataType
        if not (isinstance(vtype, T.DecimalType) and vtype.scale == 2):
            raise TypeError(f"running sums need a DECIMAL(p,2) money column, got {vtype}")
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    if summed:
        ranged = df.repartitionByRange(*sort_keys)
    else:
        # The sort samples its input for range bounds and then reads it again to
        # shuffle; keeping the narrow input avoids computing it twice.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        ranged = df.repartitionByRange(sort_partitions(df, rows_per_partition), *sort_keys)
    sorted_rows = ranged.sortWithinPartitions(*sort_keys)
    out_schema = T.StructType(
        df.schema.fields
        + [T.StructField(_PID, T.IntegerType()), T.StructField(_IDX, T.LongType())]
        + ([T.StructField(_RUN, T.DecimalType(38, 2))] if value is not None else [])
    )
    local = sorted_rows.mapInArrow(_local_scan(group, value), out_schema)
    local = materialise(local, "scan")
    if not summed:
        df.unpersist()

    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL).alias("_s"))
    tallies = local.groupBy(_PID, *group).agg(*aggs)
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select(
        _PID,
        *group,
        F.sum("_n").over(before).alias(_OFF_N),
        *([F.sum("_s").over(before).cast(TOTAL).alias(_OFF_S)] if value is not None else []),
    ).where(F.col(_OFF_N).isNotNull())
    offsets = offsets.select(F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group], _OFF_N, *([_OFF_S] if value is not None else []))

    cond = F.col(_PID) == F.col("_o_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = local.join(F.broadcast(offsets), cond, "left")

    result_cols = [F.col(f"`{c}`") for c in df.columns]
    if position is not None:
        result_cols.append((F.col(_IDX) + F.coalesce(F.col(_OFF_N), F.lit(0))).alias(position))
    if running is not None and value is not None:
        result_cols.append((F.col(_RUN) + F.coalesce(F.col(_OFF_S), F.lit(0).cast(TOTAL))).cast(TOTAL).alias(running))
    return joined.select(*result_cols)


def sort_partitions(rows: DataFrame, rows_per_partition: int = ROWS_PER_SORT_PARTITION) -> int:
    """Range partitions for a global sort of ``rows``, which are counted."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_partition))


def top_positions(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their positions 1..k.

    Spark plans ``orderBy().limit(k)`` as a distributed top-k (each task keeps
    only its best k rows), so the numbering window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
