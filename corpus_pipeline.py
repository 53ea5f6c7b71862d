"""From raw documents to token ids for training, in five stages.

Each stage takes the documents its predecessor kept and is stored before the
next one starts, so that lost executors repeat one stage at most. ``run`` goes
through all of them. Ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm import exact_dedup, language_id, mixing, ngram_join, pieces
from chipledger.llm.queries import piece_model, table
from chipledger.llm.scaling import join_groups, small_batches
from chipledger.sources.fs import materialise, temporary_tables


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of a document) and ``key``: its id, or a hash of id
    and text if the id is null or repeated. The hashes begin at 2**62, above
    usual ids."""
    doc_id = F.col("doc_id")
    repeated = docs.where(doc_id.isNotNull()).groupBy(doc_id.alias("id")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    rows = docs.select(F.struct("*").alias("doc"), doc_id.alias("id"))
    marked = join_groups(rows, materialise(repeated, "repeated-ids"), "id", "left")
    hashed = F.xxhash64("id", "doc.text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return marked.select("doc", F.when(F.col("id").isNotNull() & F.col("rows").isNull(), F.col("id")).otherwise(hashed).alias("key"))


def keep_readable(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, for want of letters. If
    no document names its language, there is none to tell, and letters decide."""
    small_batches(spark)
    model = language_id.train(docs)
    if not model.families:
        return docs.where(language_id.lettered("text"))
    found = language_id.identify(F.col("text"), model)
    return docs.where(found["lang"] != language_id.UNKNOWN)


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the newest of each set of exact copies. If its row is repeated, the
    largest by all columns stays."""
    small_batches(spark)
    groups = exact_dedup.exact_duplicates(docs).where("group_size > 1").groupBy(F.col("text_sha256").alias("digest"))
    groups = materialise(groups.agg(F.max("keep_id").alias("newest"), F.count_if("kept").alias("rows")), "copied-texts")
    # A table of short hashes is small enough to be sent to all tasks for longer,
    # and spares the shuffle of the texts that have no copies.
    short = F.xxhash64("digest").alias("short")
    hits = materialise(groups.select(short).distinct(), "copied-hashes")
    rows = docs.select(F.struct("*").alias("doc"), exact_dedup.normal_digest("text").alias("digest")).withColumn("short", short)
    single = rows.join(hits, "short", "left_anti").select("doc.*")
    copied = join_groups(rows.join(hits, "short", "left_semi"), groups, "digest", "left")
    copied = copied.where(F.col("rows").isNull() | F.col("doc.doc_id").eqNullSafe(F.col("newest")))
    kept = single.unionByName(copied.where("coalesce(rows, 1) = 1").select("doc.*"))
    if groups.where("rows > 1").take(1):
        repeated = copied.where("rows > 1").groupBy("digest").agg(F.max("doc").alias("doc"))
        kept = kept.unionByName(repeated.select("doc.*"))
    return kept


def keep_dissimilar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    small_batches(spark)
    rows = keyed(docs)
    classes = ngram_join.near_duplicates(rows.select("key", "doc.text"), "key")
    copies = materialise(classes.where("doc_id <> component_id").select(F.col("doc_id").alias("key")), "near-copies")
    return rows.join(copies, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring the sources to their target weights. A document that the mix takes
    twice is there twice; one that it takes in part stays whole."""
    rows = keyed(docs)
    taken, _ = mixing.mix(mixing.sized(rows.select("key", "doc.text", "doc.source"), "key"))
    copies = taken.where("taken > 0").select(
        F.col("doc_id").alias("key"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("copies")
    )
    repeated = rows.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("doc.*")


def to_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    small_batches(spark)
    vocabulary = pieces.Vocabulary.load(piece_model())
    encoded = docs.withColumn("pieces", pieces.round_trip(F.col("text"), vocabulary))
    return encoded.select("doc_id", "source", "lang", "pieces.ids", (F.col("pieces.decoded") == F.col("text")).alias("intact"))


STAGES = [
    ("language_id", keep_readable),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("source_mix", mix_sources),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, source_dir), name)
    return docs
