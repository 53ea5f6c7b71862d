"""The operators applied to a folder of Parquet tables.

Each function takes the session and the folder and returns one row per
document, page or vector, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.fs import materialise, workspace
from . import (
    centroids,
    credentials,
    exact_dedup,
    filter_audit,
    language_id,
    mixing,
    ngram_join,
    pieces,
    token_counts,
    url_filter,
    vector_dedup,
    vector_search,
    warc,
)
from .scaling import small_batches


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words the training mix takes."""
    taken, sources = mixing.mix(mixing.sized(table(spark, source_dir, "documents")))
    first = F.col("sources")[0]
    by_source = F.broadcast(sources)  # at most mixing.MAX_PATTERNS rows
    return taken.join(by_source, first.eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken", "source")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again.

    ``model`` defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    vocabulary = pieces.Vocabulary.load(model or piece_model())
    encoded = table(spark, source_dir, "documents").select("doc_id", pieces.round_trip(F.col("text"), vocabulary).alias("pieces"))
    return encoded.select("doc_id", "pieces.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in every document, as counts and positions. A document
    that is there twice has its result twice."""
    docs = table(spark, source_dir, "documents")
    count = lambda kind: F.count_if(F.col("kind") == kind)
    found = credentials.find_secrets(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).agg(
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        credentials.span_list(base_only=True).alias("base"),
        credentials.span_list(base_only=False).alias("spans"),
    )
    text = lambda name: F.coalesce(name, F.lit(""))
    own = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text"))
    return docs.select("doc_id", credentials.text_hash(F.col("text"))).join(found, own, "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(text("base"), 256).alias("base_sha256"),
        text("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may enter the corpus."""
    pages = table(spark, source_dir, "pages")
    return url_filter.judge(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"])


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, drawn
    by checksum of their id, is held out of the training."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def counted_tokens(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document: ``doc_id, source, lang, tokenizer,
    tokens``."""
    vocabulary = pieces.Vocabulary.load(model or piece_model())
    counted = table(spark, source_dir, "documents").select(
        "doc_id", "source", "lang", F.lit("piece_bpe_32k").alias("tokenizer"), F.size(pieces.encode(F.col("text"), vocabulary)).alias("tokens")
    )
    return materialise(counted, "token-counts")


def updated_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Token totals by source and language of documents that changed from
    ``before`` to ``after``. The first state is committed as inserts, and the
    change as inserts, deletes and revised counts on top. Each batch is committed
    twice, as a job that was run again would; it counts once."""
    spark = after.sparkSession
    totals = token_counts.TokenTotals(workspace(spark, "token-totals"))
    for _ in range(2):
        totals.commit(token_counts.signed_changes(before.limit(0), before), "first-state")
        totals.commit(token_counts.signed_changes(before, after), "changes")
    return totals.read(spark)


def vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings with the same label."""
    return vector_dedup.near_duplicates(table(spark, source_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back."""
    folder = workspace(spark, "warc")
    warc.write_warc(table(spark, source_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share most of their word 5-grams."""
    return ngram_join.near_duplicates(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, source_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings in eight clusters."""
    return centroids.cluster(table(spark, source_dir, "embeddings"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality filters remove per language, in each order."""
    return filter_audit.audit_filters(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
