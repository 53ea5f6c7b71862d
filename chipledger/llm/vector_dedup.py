"""Near-duplicate embeddings by binary codes of rotated vectors.

Vectors are turned by seeded random rotations, and the signs of the turned
coordinates form their codes. Bands of code bits bring similar vectors
together. Within a band, a code and its correction factor give an unbiased
estimate of a cosine with a confidence bound; only pairs that may reach the
threshold are computed again from the vectors, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .components import connected_components
from .scaling import join_groups, sorted_groups

#: Aimed-at share of the linked pairs that meet in a band.
RECALL = 0.9999
#: Vectors per band key that are aimed at, and that one comparison holds.
BAND_ROWS, BLOCK_ROWS = 32, 512
#: Standard errors that an estimate may be off before a pair is missed.
CONFIDENCE = 5.0


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash of unsigned 64-bit numbers; different ones stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def band_plan(rows: int, least: float) -> tuple[int, int]:
    """Bits per band and number of bands for the rows of the largest label.

    More rows take longer bands, which hold fewer vectors each, and more of
    them, so that the expected recall stays the same."""
    bits = min(24, max(4, math.ceil(math.log2(max(rows, 2) / BAND_ROWS))))
    meet = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - meet))


def rotation(size: int, number: int) -> np.ndarray:
    """Random rotation ``number`` of vectors of a size; the same everywhere."""
    turned, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return turned * np.sign(np.diag(upper))


def bands(unit: np.ndarray, bits: int, count: int) -> np.ndarray:
    """Key of each unit vector in each band."""
    size = unit.shape[1]
    turned = [unit @ rotation(size, i) for i in range(math.ceil(bits * count / size))]
    signs = np.concatenate(turned, axis=1)[:, : bits * count] > 0
    return signs.reshape(len(unit), count, bits) @ (1 << np.arange(bits))


def may_reach(unit: np.ndarray, least: float) -> np.ndarray:
    """Matrix of the pairs whose estimated cosine, with its bound, reaches
    ``least``. The factor of a code is its cosine with its own vector."""
    size = unit.shape[1]
    if size < 3:
        return np.ones((len(unit), len(unit)), dtype=bool)
    turned = (unit @ rotation(size, 0)).astype(np.float32)
    code = np.where(turned > 0, np.float32(1 / math.sqrt(size)), np.float32(-1 / math.sqrt(size)))
    factor = np.einsum("ij,ij->i", code, turned)
    bound = np.sqrt(np.maximum(0, 1 - factor**2)) / factor * CONFIDENCE / math.sqrt(size - 1)
    return (code @ turned.T) / factor[:, None] + bound[:, None] >= least - 1e-4


def links(ids: np.ndarray, vectors: np.ndarray, side: np.ndarray, band: int, bits: int, count: int, least: float) -> list[np.ndarray]:
    """Compare the vectors of a band key: ids that have links, how many, and
    the smallest id they are linked to in this group. Vectors of different
    ``side`` are compared if there are two, else all. A pair counts in the
    first band that it shares."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    reach = may_reach(unit, least)
    one, other = np.nonzero(np.triu(reach | reach.T, 1))
    if side.min() != side.max():
        across = side[one] != side[other]
        one, other = one[across], other[across]
    exact = np.einsum("ij,ij->i", unit[one], unit[other]) >= least
    one, other = one[exact], other[exact]
    keys = bands(unit, bits, count)
    first = np.concatenate([(keys[a] == keys[b]).argmax(axis=1) for a, b in _slices(one, other)]) if len(one) else one
    one, other = one[first == band], other[first == band]
    root = ids.copy()
    while (root[one] != root[other]).any():
        low = np.minimum(root[one], root[other])
        np.minimum.at(root, one, low)
        np.minimum.at(root, other, low)
    number = np.bincount(one, minlength=len(ids)) + np.bincount(other, minlength=len(ids))
    return [column[number > 0] for column in (ids, number, root)]


def _slices(one: np.ndarray, other: np.ndarray, rows: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(one), rows):
        yield one[at : at + rows], other[at : at + rows]


def near_duplicates(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is that
    id), one row per vector. Vectors that are null, empty or zero, hold a null
    or a non-finite number, or have no label link with nothing; neither do
    vectors of different length. Equal vectors are linked. Of rows with the same
    id, the one with the largest label and components is compared, and each has
    its result; a row without an id links with nothing.

    A band key with many vectors is cut into blocks that are compared pairwise,
    each in its own task, so no group is held whole.
    """
    number = F.col("_x").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(number, lambda x: x != 0)
    usable = (
        vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("_x"), F.col(label_col).alias("label"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("vec_id").agg(F.max(F.struct("label", number.alias("x"))).alias("row")).select("vec_id", "row.*")
    )
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, count = band_plan(largest, least)

    keyed_schema = "vec_id long, x array<double>, band int, key long"

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch):
                unit = _matrix(part)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                # All 64 bits of the label's hash count, so that labels stay apart.
                seed = mixed(part.column("label_key").to_numpy().view(np.uint64) + np.uint64(unit.shape[1]))[:, None]
                keys = mixed(seed + ((np.arange(count) << 24) + bands(unit, bits, count)).astype(np.uint64)).view(np.int64)
                rows = pa.array(np.repeat(np.arange(len(unit)), count))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(rows), part.column("x").take(rows), pa.array(np.tile(np.arange(count, dtype=np.int32), len(unit))), pa.array(keys.ravel())],
                    names=["vec_id", "x", "band", "key"],
                )

    keyed = usable.select("vec_id", "x", F.xxhash64("label").alias("label_key")).mapInArrow(key, keyed_schema)
    keyed = materialise(keyed, "band-keys")
    sizes = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    blocks = (
        join_groups(keyed, sizes, "key", "left").withColumn("parts", parts).withColumn("side", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("key", F.least("side", "with"), F.greatest("side", "with")))
        .select("block", "side", "band", "vec_id", "x")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "block"):
            if len(group) > 1:
                column = lambda name, group=group: group.column(name).to_numpy()
                found = links(column("vec_id"), _matrix(group), column("side"), int(column("band")[0]), bits, count, least)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["vec_id", "n_links", "root"])

    ordered = blocks.repartition("block").sortWithinPartitions("block", "vec_id")
    found = materialise(ordered.mapInArrow(compare, "vec_id long, n_links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col(id_col).alias("vec_id")).join(counts, "vec_id", "left")
        .join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The column ``x`` of vectors of equal length."""
    chunks = rows.column("x").chunks if isinstance(rows, pa.Table) else [rows.column("x")]
    return np.concatenate([chunk.flatten().to_numpy() for chunk in chunks]).reshape(len(rows), -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose vectors have the same length."""
    sizes = batch.column("x").value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))
