"""Mixing sources to target weights.

Documents may belong to several sources. They are summed by membership
pattern, and a minimum-cost flow routes the words of each pattern to the
quotas of its sources, where every further repetition of a document costs more
than the one before. Within a pattern, documents are then taken in a seeded
order. Only the sums per pattern reach the driver; their number is checked.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .scaling import running_sum

WORDS = r"[^\x20\x09-\x0D]+"
MAX_PATTERNS = 100_000

Pattern = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, repeats: int) -> dict[str | None, float]:
    """Words wanted of each source: together ``share`` of all words, divided by
    weight, none above ``repeats`` times its source. What a full source cannot
    take is shared again among the others. Weights repeat over the sources in
    code point order, null last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        for s in full:
            targets[s] = float(repeats * sizes[s])
        left = max(0.0, left - sum(targets[s] for s in full))
        open_sources -= full
    return targets


def route(patterns: dict[Pattern, int], quotas: dict[str | None, int], repeats: int) -> dict[Pattern, int]:
    """Words to take of each pattern, at the least cost of repetition.

    Repetition ``k`` of any document costs the same and more than repetition
    ``k - 1``, so the cheapest flow opens one repetition of every pattern at a
    time and fills the quotas as far as they go, rerouting earlier flow where
    that frees a quota.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    members: dict[str | None, list[Pattern]] = {s: [] for s in quotas}
    for p in patterns:
        for s in p:
            members[s].append(p)
    room = dict(quotas)
    for _ in range(repeats):
        for start, words in patterns.items():
            while words > 0:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    steps = [("s", s) for s in node] if kind == "p" else [("p", p) for p in members[node] if flow[p][node] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                            if step[0] == "s" and room[step[1]] > 0:
                                end = step
                                break
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                hops = list(zip(path, path[1:], strict=False))
                amount = min([words, room[end[1]], *(flow[b[1]][a[1]] for a, b in hops if a[0] == "s")])
                for a, b in hops:
                    if a[0] == "p":
                        flow[a[1]][b[1]] += amount
                    else:
                        flow[b[1]][a[1]] -= amount
                room[end[1]] -= amount
                words -= amount
    return {p: sum(to.values()) for p, to in flow.items()}


def count_words(text) -> F.Column:
    """Words between ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def sized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, size, sources`` of documents with a single source column.
    Stored, because every later step reads it."""
    narrow = docs.select(
        F.col(id_col).alias("doc_id"), count_words(F.col(text_col)).alias("size"), F.array(source_col).alias("sources")
    )
    return materialise(narrow, "document-sizes")


def mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Choose how many words of each document a training mix takes.

    ``docs`` has ``doc_id`` (unique), ``size`` (words) and ``sources``, a
    sorted array of the sources that hold the document; null is a source of
    its own. Returns two tables: ``doc_id, size, sources, taken``, where
    ``taken`` counts repetitions and is at most ``repeats * size``, and
    ``source, source_size, target``. The words taken of a source meet its
    target to the word as far as its documents allow: the last document of a
    repetition is taken in part. The same seed gives the same choice. Empty
    documents are taken with 0 words; an empty table gives empty tables.
    """
    spark = docs.sparkSession
    sums = docs.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(sums) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    patterns = {tuple(row["sources"]): row["size"] for row in sums}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, weights, share, repeats)
    used = route(patterns, {s: round(t) for s, t in targets.items()}, repeats)

    seeded = docs.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    drawn = running_sum(seeded, ["sources", "_draw", "doc_id"], "size", "_end")
    starts = drawn.groupBy("sources").agg(F.min(F.col("_end") - F.col("size")).alias("_start"))
    plan = _table(
        spark,
        {"sources": pa.list_(pa.string()), "_words": pa.int64(), "_used": pa.int64()},
        [(list(p), patterns[p], used[p]) for p in patterns],
    )
    limits = F.broadcast(starts.join(plan, "sources"))  # MAX_PATTERNS rows at most
    before = F.col("_end") - F.col("size") - F.col("_start")
    zero = F.lit(0).cast("long")
    rounds = [F.greatest(zero, F.least("size", F.col("_used") - k * F.col("_words") - before)) for k in range(repeats)]
    taken = drawn.join(limits, "sources").select("doc_id", "size", "sources", sum(rounds[1:], rounds[0]).alias("taken"))
    by_source = {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    return taken, _table(spark, by_source, [(s, sizes[s], float(targets[s])) for s in sizes])


def _table(spark: SparkSession, columns: dict[str, pa.DataType], rows: list[tuple]) -> DataFrame:
    """A small table. As Arrow data it needs no Python workers on the executors,
    which Python rows do."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows], schema=pa.schema(columns)))
