"""Joins and running sums that stay balanced when one key holds many rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.fs import materialise


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Limit the rows that a Python worker of this session gets at once. The
    default of 10,000 suits numbers; that many texts take hundreds of MB."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join one row per group back to the rows of the group.

    After a ``groupBy`` the groups already lie hashed by ``key``. Spark would
    join on that layout, and a hot group would stay in one task. The second
    join column makes the join shuffle both sides itself, so that adaptive
    execution can split a hot key.
    """
    twin = "_join_hash"
    hashed = F.xxhash64(F.col(key))
    return rows.withColumn(twin, hashed).join(groups.withColumn(twin, hashed), [key, twin], how).drop(twin)


def running_sum(rows: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` (a non-negative long) over this row
    and all before it in ``order``.

    ``order`` must be unique per row. Rows are range-partitioned and sorted,
    each task sums its own rows, and one total per task is added up on top, so
    no window spans the table. The result does not depend on where the
    partitions begin.
    """
    part, local = "_part", "_local"
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(part, F.spark_partition_id())
    schema = ranged.withColumn(local, F.lit(0).cast("long")).schema

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False)
            totals = np.cumsum(values, dtype=np.int64) + before
            before = int(totals[-1]) if len(totals) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals)], names=[*batch.schema.names, local])

    summed = materialise(ranged.mapInArrow(sums, schema), "running-sum")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summed.groupBy(part).agg(F.max(local).alias("_sum")).select(
        part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per partition of the sort.
    return summed.join(F.broadcast(offsets), part).withColumn(out, F.col("_before") + F.col(local)).drop(part, local, "_before")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start < end:
                if held and held[-1].column(key)[0].as_py() != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
