"""Near-duplicate documents: a Jaccard join of word n-grams by a token-group matrix.

Documents with the same n-grams count once. The others are put into groups of
similar documents, and the matrix holds the union of each group's tokens. A
document's overlap with that union bounds its overlap with every member, so
only the groups that qualify are opened and compared in full.

The matrix holds some of the smallest n-gram hashes of a document, which are
like a random sample of its n-grams. Of two short documents that share four
fifths of their n-grams, one sampled token at least is common; of two long ones,
none is with a chance of about 1e-11. Tokens from passages that many documents
share are sampled only where they make up most of a document. Within an opened
group, the smallest hashes are compared first, and whole sets only where those
agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.fs import materialise, temporary_tables
from .components import connected_components
from .scaling import join_groups, sorted_groups

WORDS = 5
#: Linked from this many hundredths of the union on.
PERCENT = 80
#: Tokens kept of a document, and those of them that enter the matrix.
KEPT, SAMPLED = 96, 20
#: A token of more documents than this is common, and the most tokens that may
#: be; with more documents, a token must occur in more of them.
COMMON, COMMON_TOKENS = 100, 1_000_000
#: A document with a smaller share of rare tokens is sampled by its common ones
#: too. Up to a fifth of its tokens may be its own, and those are rare: with
#: twice as many rare ones, half of them are still shared with a near duplicate.
RARE = 0.4
#: Share of the smaller set of kept tokens that two documents must share. At a
#: similarity of 0.8 it is 0.8 on average, and 0.5 is 7 deviations off.
HOPEFUL = 0.5
#: Documents compared in one piece.
BLOCK_ROWS = 128

FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX
    return values ^ (values >> np.uint64(29))


def ngrams(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the word n-grams of each text, A-Z in
    lower case. A text with fewer words gives one hash, one without words none."""
    coded = [(text or "").encode("utf-8", "replace").lower() + b"\n" for text in texts]
    flat = np.frombuffer(b"".join(coded), dtype=np.uint8)
    text_start = np.cumsum([0, *map(len, coded)])
    inside = ~SPACE[flat]
    first = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(first):
        return [np.zeros(0, dtype=np.int64)] * len(texts)
    length = np.flatnonzero(inside & ~np.append(inside[1:], False)) - first + 1
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    powers = np.multiply.accumulate(np.full(length.max() + 1, FACTOR, dtype=np.uint64))
    terms = (flat[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    word = _mixed(np.add.reduceat(terms, np.cumsum(length) - length) + length.astype(np.uint64))
    padded = np.append(word, np.zeros(words, dtype=np.uint64))
    gram = np.zeros(len(word), dtype=np.uint64)
    for i in range(words):
        gram = _mixed(gram * FACTOR + padded[i : i + len(word)])
    bounds = np.searchsorted(first, text_start)
    found = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        own = gram[start : end - words + 1]
        if 0 < end - start < words:
            own = np.array([end - start], dtype=np.uint64)
            for value in word[start:end]:
                own = _mixed(own * FACTOR + value)
        found.append(np.unique(own.view(np.int64)) if end > start else np.zeros(0, dtype=np.int64))
    return found


def sketch_column(text: F.Column) -> F.Column:
    """``n`` n-grams, ``same`` for equal sets of them, and the smallest ``tokens``."""
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = ngrams(texts.tolist())
        same = [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() for s in sets]
        return pd.DataFrame({"n": list(map(len, sets)), "same": same, "tokens": [s[:KEPT] for s in sets]}, index=texts.index)

    schema = T.StructType.fromDDL("n long, same string, tokens array<long>")
    return F.pandas_udf(sketch, schema)(text)


def ngram_column(text: F.Column) -> F.Column:
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series(ngrams(texts.tolist()), index=texts.index, dtype=object)

    return F.pandas_udf(sets, T.ArrayType(T.LongType()))(text)


def sample(sketches: DataFrame) -> DataFrame:
    """``token, doc_id``: the tokens by which a document is found, rare ones
    first. A long document with few rare tokens is found by as many common ones."""
    counts = sketches.select(F.explode("tokens").alias("token")).groupBy("token").count()
    least = max(COMMON, KEPT * sketches.count() // COMMON_TOKENS)
    common = np.array(sorted(row["token"] for row in counts.where(F.col("count") > least).select("token").toLocalIterator()), dtype=np.int64)

    def choose(tokens: pd.Series, sizes: pd.Series) -> pd.Series:
        ordered = []
        for own, size in zip(tokens, sizes, strict=True):
            often = np.isin(own, common, assume_unique=True) if len(common) else np.zeros(len(own), dtype=bool)
            rare, shared, most = own[~often], own[often], min(SAMPLED, size // WORDS + 1)
            if most == SAMPLED and len(rare) < RARE * len(own):
                ordered.append(np.concatenate([rare[:most], shared[:most]]))
            else:
                ordered.append(np.concatenate([rare, shared])[:most])
        return pd.Series(ordered, index=tokens.index, dtype=object)

    chosen = F.pandas_udf(choose, T.ArrayType(T.LongType()))("tokens", "n")
    return sketches.select("doc_id", F.explode(chosen).alias("token"))


def qualifying(postings: DataFrame) -> DataFrame:
    """``grp, doc_id``: the groups that each document must be compared with.

    The smallest document with a token leads it, and a document joins the group
    of the leader of most of its tokens. It qualifies for its own group and for
    every group whose union holds enough of its tokens."""
    leaders = postings.groupBy("token").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    led = materialise(join_groups(postings, leaders, "token"), "led-tokens")
    votes = led.groupBy("doc_id", "leader").count()
    home = votes.groupBy("doc_id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("grp"))
    for _ in range(2):  # a leader that joined another group takes its followers along
        home = materialise(home, "document-groups")
        moved = home.select(F.col("doc_id").alias("grp"), F.col("grp").alias("next"))
        home = join_groups(home, moved, "grp", "left").select("doc_id", F.coalesce("next", "grp").alias("grp"))
    home = materialise(home, "document-groups")
    matrix = led.select("doc_id", "token").join(home, "doc_id").select("token", "grp").distinct()
    least = F.when(F.col("tokens") < SAMPLED, 1).otherwise(2)
    sizes = postings.groupBy("doc_id").agg(F.count(F.lit(1)).alias("tokens"))
    overlap = join_groups(led.select("doc_id", "token"), matrix, "token").groupBy("doc_id", "grp").agg(F.count(F.lit(1)).alias("shared"))
    visits = overlap.join(sizes, "doc_id").where(F.col("shared") >= least).select("grp", "doc_id")
    visits = materialise(visits.unionByName(home.select("grp", "doc_id")).distinct(), "separate-groups")
    # Groups are any partition. One whose leader also qualifies for an earlier
    # group moves there with all its visitors, so that copies meet only once.
    moved = visits.groupBy("doc_id").agg(F.min("grp").alias("next")).select(F.col("doc_id").alias("grp"), "next")
    return join_groups(visits, moved, "grp", "left").select(F.coalesce("next", "grp").alias("grp"), "doc_id").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, width = np.zeros((len(sets), len(sets))), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def in_blocks(visits: DataFrame, arrays: DataFrame) -> DataFrame:
    """``block, grp, doc_id, x``, sorted by block: every two documents of a group
    meet in a block. ``arrays`` has the ``x`` of each document."""
    sizes = visits.groupBy("grp").count().where("count > 1")
    opened = join_groups(visits, sizes, "grp").select("grp", "doc_id", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
    side = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = opened.withColumn("side", side).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("grp", F.least("side", "with"), F.greatest("side", "with")).alias("block")
    rows = pairs.select(block, "grp", "doc_id").join(arrays.hint("merge"), "doc_id").select("block", "grp", "doc_id", "x")
    return rows.repartition("block").sortWithinPartitions("block", "doc_id")


def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a block whose kept tokens agree with those of another."""
    for group in sorted_groups(batches, "block"):
        own = [x.values.to_numpy() for x in group.column("x")]
        size = np.array(list(map(len, own)))
        agree = overlaps(own) >= HOPEFUL * np.minimum(size[:, None], size)
        np.fill_diagonal(agree, False)
        yield from group.select(["grp", "doc_id"]).filter(pa.array(agree.any(axis=1))).to_batches()


def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a block with the smallest one that links lead to."""
    for group in sorted_groups(batches, "block"):
        ids = group.column("doc_id").to_numpy()
        own = [x.values.to_numpy() for x in group.column("x")]
        size, common = np.array(list(map(len, own))), overlaps(own)
        one, other = np.nonzero(np.triu(100 * common >= PERCENT * (size[:, None] + size - common), 1))
        root = ids.copy()
        while (root[one] != root[other]).any():
            low = np.minimum(root[one], root[other])
            np.minimum.at(root, one, low)
            np.minimum.at(root, other, low)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root)], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word 5-grams have a Jaccard similarity of
    at least 0.8, and return the classes: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to. Texts without words
    link with nothing. Ids must be unique; only the two columns are read. Large
    groups are compared in pairs of blocks, each pair in its own task.
    """
    with temporary_tables(docs.sparkSession) as keep:
        return keep(_classes(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))), "near-duplicates")


def _classes(texts: DataFrame) -> DataFrame:
    sketches = materialise(texts.select("doc_id", sketch_column(F.col("text")).alias("s")).select("doc_id", "s.*"), "ngram-sketches")
    classes = sketches.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    members = materialise(join_groups(sketches.select("doc_id", "n", "same"), classes, "same", "left").select("doc_id", "n", "first"), "equal-sets")
    distinct = sketches.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    distinct = materialise(distinct.select("doc_id", "n", "tokens"), "distinct-sets")

    visits = materialise(qualifying(materialise(sample(distinct), "sampled-tokens")), "group-visits")
    kept = in_blocks(visits, distinct.select("doc_id", F.col("tokens").alias("x")))
    visits = materialise(kept.mapInArrow(hopeful, "grp long, doc_id long").distinct(), "hopeful-visits")
    wanted = texts.join(visits.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    sets = materialise(wanted.select("doc_id", ngram_column(F.col("text")).alias("x")), "ngram-sets")
    found = connected_components(in_blocks(visits, sets).mapInArrow(linked, "a long, b long"))
    found = found.select(F.col("node").alias("first"), "component")
    return join_groups(members, found, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")
    )
