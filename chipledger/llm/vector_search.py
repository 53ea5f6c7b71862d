"""Exact top-k search by inner product, in three phases with a uniform threshold.

The components of a vector are cut into two halves, and the score of a pair is
the sum of its two partial scores. Vectors lie in blocks, one task each, and
every query visits every block twice:

1. Each half of each block lists the best partial scores of a query. Their full
   scores are gathered, and the k-th best of all blocks is the query's cutoff.
2. The cutoff goes back to the blocks. A pair that reaches it must reach half of
   it in one half at least; entries below that in both are passed over.
3. Only for the entries left, the other half's score is added, and those that
   reach the cutoff compete for the k places.

A block answers with at most k rows per query and phase, however many vectors
are equal, and no task holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .vectors import matrix, whole_vector

#: Vectors that a task holds at most, and pairs that it scores at once.
BLOCK_ROWS, TILE = 131_072, 2_000_000
#: Below every score; twice as much still fits.
NONE = -(2**61)


class Block:
    """The vectors of one block that have the same length, sorted by id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        last = np.append(ids[1:] != ids[:-1], True)
        self.ids, self.rows = ids[last], rows[last]
        self.longest = np.sqrt((self.rows.astype(float) ** 2).sum(axis=1).max(initial=0))
        self.kept: dict[type, np.ndarray] = {}

    def partial_scores(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of both halves; a query's own vector scores ``NONE``."""
        largest = self.longest * np.sqrt((queries.astype(float) ** 2).sum(axis=1).max())
        kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
        if kind not in self.kept:
            self.kept[kind] = self.rows.astype(kind)
        rows = self.kept[kind]
        middle, queries = rows.shape[1] // 2, queries.astype(kind)
        halves = queries[:, :middle] @ rows[:, :middle].T, queries[:, middle:] @ rows[:, middle:].T
        place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        own = np.flatnonzero(self.ids[place] == ids)
        for half in halves:
            half[own, place[own]] = NONE
        return halves

    def tiles(self, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        step = max(1, TILE // len(self.ids))
        for at in range(0, len(columns[0]), step):
            yield tuple(column[at : at + step] for column in columns)


def listed(block: Block, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: query ids and full scores of the best entries of either half."""
    halves = block.partial_scores(ids, queries)
    if len(block.ids) > k:
        best = [np.argpartition(half, -k, axis=1)[:, -k:] for half in halves]
        place = np.sort(np.concatenate(best, axis=1), axis=1)
    else:
        place = np.tile(np.arange(len(block.ids)), (len(ids), 1))
    score = sum(np.take_along_axis(half, place, axis=1).astype(np.int64) for half in halves)
    score[:, 1:][place[:, 1:] == place[:, :-1]] = NONE
    score = np.sort(score, axis=1)[:, -k:]
    found = score > NONE
    return np.repeat(ids, found.sum(axis=1)), score[found]


def resolved(block: Block, ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Phases 2 and 3: query id, vector id and score of the k best entries that
    reach the cutoff."""
    one, other = block.partial_scores(ids, queries)
    least = np.ceil(cutoff / 2).astype(one.dtype)[:, None] if one.dtype != np.int64 else -(-cutoff // 2)[:, None]
    query, place = np.nonzero((one >= least) | (other >= least))
    score = one[query, place].astype(np.int64) + other[query, place].astype(np.int64)
    enough = (score >= cutoff[query]) & (score > NONE)
    query, place, score = query[enough], place[enough], score[enough]
    order = np.lexsort((place, -score, query))
    query, place, score = query[order], place[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(column[rank < k] for column in (ids[query], block.ids[place], score))


def visit(vectors: DataFrame, queries: DataFrame, blocks: int, answer, schema: str) -> DataFrame:
    """Send every query to every block and return what ``answer`` finds there."""
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "x", F.lit(0).cast("long").alias("cutoff"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "x", "cutoff")
    dealt = rows.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks", "vec_id", "x").drop("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = defaultdict(list)
        ready: dict[int, Block] | None = None
        for batch in batches:
            sizes, asks = batch.column("x").value_lengths().to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            if asks.any() and ready is None:
                _hold(batch, sizes, ~asks, held)
                ready = {size: Block(*map(np.concatenate, zip(*parts, strict=True))) for size, parts in held.items()}
                held.clear()
            if ready is None:
                _hold(batch, sizes, ~asks, held)
                continue
            for size in np.unique(sizes[asks]):
                if size in ready:
                    part = batch.filter(pa.array(asks & (sizes == size)))
                    columns = part.column("vec_id").to_numpy(), matrix(part.column("x"), size), part.column("cutoff").to_numpy()
                    for tile in ready[size].tiles(*columns):
                        yield answer(ready[size], *tile)

    return dealt.mapInArrow(run, schema)


def _hold(batch: pa.RecordBatch, sizes: np.ndarray, chosen: np.ndarray, held: dict[int, list]) -> None:
    for size in np.unique(sizes[chosen]):
        part = batch.filter(pa.array(chosen & (sizes == size)))
        held[size].append((part.column("vec_id").to_numpy(), matrix(part.column("x"), size)))


def best(rows: DataFrame, k: int, *order: F.Column) -> DataFrame:
    """The first ``k`` rows of each query, with their ``rank``. Spark applies the
    limit before the shuffle too."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Components are turned into ``floor(scale * x)``, so that scores are whole
    numbers and exact. Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id, and a query with fewer candidates has fewer rows. The vector with
    the query's own id is no candidate.

    Rows without an id take no part, nor do vectors that are null, hold a null or
    non-finite component, or are longer than 2**29 after scaling. Vectors meet
    those with as many components. Of such rows with the same id, the one with
    the largest components counts. Only the two columns are read.
    """
    spark = vectors.sparkSession
    whole = lambda rows: rows.select(F.col(id_col).cast("long").alias("vec_id"), whole_vector(F.col(vector_col), scale).alias("x")).where("vec_id IS NOT NULL AND x IS NOT NULL")
    candidates = materialise(whole(vectors), "search-vectors")
    asked = materialise(whole(queries).groupBy("vec_id").agg(F.max("x").alias("x")), "search-queries")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-candidates.count() // BLOCK_ROWS))

    def lists(block: Block, ids: np.ndarray, rows: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, listed(block, ids, rows, k))), names=["query_id", "score"])

    def entries(block: Block, ids: np.ndarray, rows: np.ndarray, cutoff: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, resolved(block, ids, rows, cutoff, k))), names=["query_id", "vec_id", "score"])

    gathered = visit(candidates, asked.withColumn("cutoff", F.lit(0).cast("long")), blocks, lists, "query_id long, score long")
    cutoffs = best(gathered, k, F.desc("score")).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    told = materialise(asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(NONE))), "search-cutoffs")
    found = visit(candidates, told, blocks, entries, "query_id long, vec_id long, score long")
    return best(found, k, F.desc("score"), F.asc("vec_id")).select("query_id", "rank", "vec_id", "score")
