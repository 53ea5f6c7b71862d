"""Exact duplicates, found with streaming state on disk.

Arriving documents are reduced to a digest, a stable identifier and a locator
of their content. A streaming aggregation without a watermark keeps one entry
per digest in RocksDB, so state never expires and a later arrival still meets
every earlier one. Where a digest is hit again, the full texts are compared
byte by byte before documents count as copies.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.fs import materialise, workspace
from ..streaming.jobs import Changelog, await_completion, named_batches
from .scaling import join_groups

#: State lies on disk, and each partition's takes what it needs: preallocated
#: files would take megabytes for every one, however little it holds.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@F.pandas_udf(T.StringType())
def normal_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of the normal form, as lower-case hex. That is the text in UTF-8 with
    A-Z lower-cased and nothing else changed; null is empty."""
    return texts.map(lambda text: hashlib.sha256((text or "").encode().lower()).hexdigest())


@F.pandas_udf(T.StructType([T.StructField("text_sha256", T.StringType()), T.StructField("_text", T.BinaryType())]))
def digest_and_bytes(texts: pd.Series) -> pd.DataFrame:
    """:func:`normal_digest` and the normal form itself. One Python worker makes
    both; two functions around a join hold two workers in every task."""
    normal = [(text or "").encode().lower() for text in texts]
    digests = [hashlib.sha256(text).hexdigest() for text in normal]
    return pd.DataFrame({"text_sha256": digests, "_text": normal}, index=texts.index)


def arrivals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the state needs of each document: ``doc_id, text_sha256, locator``.
    The locator is the file that holds the text, empty if it came from none."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        normal_digest(F.col(text_col)).alias("text_sha256"),
        F.input_file_name().alias("locator"),
    )


def start_digest_state(spark: SparkSession, source: str, entries: Changelog, checkpoint: str):
    """Start the stateful stream over a folder of :func:`arrivals`.

    Every micro-batch adds the entries it changed to ``entries``, once even if
    it is replayed. Starting again with the same ``checkpoint`` carries the
    state on. A hot digest reaches its state as one row per task.
    """
    schema = "doc_id long, text_sha256 string, locator string"
    state = (
        spark.readStream.schema(schema).parquet(source)
        .groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "locator")).alias("newest"), F.count(F.lit(1)).alias("group_size"))
    )
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return (
            state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(named_batches(checkpoint, entries.append_once)).trigger(availableNow=True).start()
        )
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased.

    Returns one row per document: ``doc_id, keep_id`` (the largest id of the
    group), ``group_size, kept, text_sha256``. Null texts count as empty, and
    empty texts are equal to each other. Ids may repeat or be null: every row
    counts, and the rows of a group that have its largest id are all ``kept``;
    null is below every id. Other columns are not read. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    home = workspace(spark, "exact-dedup")
    arrivals(docs, id_col, text_col).write.parquet(f"{home}/arrivals")
    entries = Changelog(f"{home}/entries")
    await_completion(start_digest_state(spark, f"{home}/arrivals", entries, f"{home}/checkpoint"))

    seen = spark.read.parquet(f"{home}/arrivals").select("doc_id", "text_sha256")
    state = entries.current(spark, ["text_sha256"], ["newest", "group_size"])
    if state is None:
        return _verdicts(seen.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)}))
    newest = F.col("newest.doc_id").alias("keep_id")
    groups = materialise(state.where("group_size > 1").select("text_sha256", newest, "group_size"), "digest-hits")
    check_bytes(docs.select(F.col(text_col).alias("text")), groups)
    return _verdicts(join_groups(seen, groups, "text_sha256", "left"))


def check_bytes(texts: DataFrame, groups: DataFrame) -> None:
    """Raise ``ValueError`` if ``text`` differs within a group of equal digests."""
    if clashes(texts, groups).count():
        raise ValueError("different texts share a SHA-256 digest")


def clashes(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests in ``groups`` that different texts share."""
    # A stored table of short hashes is known to be small, so that the texts need
    # no shuffle to meet it. One that it lets through by chance has its own digest.
    short = F.xxhash64("text_sha256").alias("_short")
    hashed = texts.select(digest_and_bytes("text").alias("normal")).select("normal.*").withColumn("_short", short)
    hits = hashed.join(materialise(groups.select(short).distinct(), "hit-hashes"), "_short", "left_semi")
    # Grouping by the text itself compares all its bytes, and copies within a
    # task merge before the shuffle.
    return hits.select("text_sha256", "_text").distinct().groupBy("text_sha256").count().where("count > 1")


def _verdicts(grouped: DataFrame) -> DataFrame:
    keep = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
