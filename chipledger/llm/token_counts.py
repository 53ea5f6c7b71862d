"""Token totals kept current from signed changes.

Totals by source, language and tokenizer version are sums, so a changed
document adds its new count and takes away its old one. Every batch of changes
is stored once as its own small table of signed sums, and the totals are the
sum of the stored tables. Nothing is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import AppendOnlyTable

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes between two states of documents: ``source, lang, tokenizer,
    tokens, sign``.

    Both frames have ``doc_id, source, lang, tokenizer, tokens``. A document
    only in ``after`` is an insert, one only in ``before`` a delete, and one
    whose count, source or language differs is both. Rows equal in both cancel
    out when summed."""
    columns = [*GROUP, "tokens"]
    return before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))


class TokenTotals:
    """Totals in a folder on shared storage."""

    def __init__(self, folder: str):
        self.store = AppendOnlyTable(folder)

    def commit(self, changes: DataFrame, batch: str) -> bool:
        """Add the signed changes of a batch. A batch whose name is already
        stored changes nothing and returns False, so a failed job can simply
        run again. A null count is 0 tokens; null sources and languages are
        groups of their own."""
        tokens = F.coalesce(F.col("tokens"), F.lit(0)) * F.col("sign")
        sums = changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))
        return self.store.append_once(sums.where("documents <> 0 OR tokens <> 0"), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens``, without empty groups."""
        stored = self.store.read(spark, SUMS)
        if stored is None:
            return spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, SUMS.split(", "))])
        sums = stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
