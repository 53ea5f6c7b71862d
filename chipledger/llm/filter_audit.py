"""What each quality filter removes, in every order that filters can run in.

One pass over the texts gives each document a mask: a bit for every filter that
it fails. Documents are counted by part of the corpus and mask, which leaves at
most 32 cells a part. A recursive query then extends sequences of filters by one
unused filter at a time; it carries the bits already applied and says for every
mask whether this step keeps, removes or no longer meets it.
"""

from __future__ import annotations

import re
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scaling import join_groups

CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", re.compile(rb"[#$%&*|]")
#: Bytes of a character after its first.
LATER_BYTES = bytes(range(0x80, 0xC0))
#: Filters in the order of their bits.
FILTERS = "ABCDE"
#: The bit of the filter that looks for copies.
COPY = 16

STEPS = """
WITH RECURSIVE sequences (steps, filter, earlier, applied, letters, mask, removed, redundant) AS (
    SELECT '', '', 0, 0, letters, mask, false, false FROM {masks}
    UNION ALL
    SELECT steps || letter, letter, applied, applied | bit, letters, mask,
           mask & bit <> 0 AND mask & applied = 0,
           mask & bit <> 0 AND mask & applied <> 0
    FROM sequences LATERAL VIEW inline(filter(letters, one -> applied & one.bit = 0)) unused AS letter, bit
)
SELECT part, steps, filter,
       sum(if(mask & applied = 0, documents, 0)) AS kept,
       sum(if(removed, documents, 0)) AS removed,
       sum(if(redundant, documents, 0)) AS redundant,
       sum(if(mask = applied - earlier, documents, 0)) AS unique_fails,
       sum(if(removed, good, 0)) AS good_lost,
       sum(if(removed, toxic, 0)) AS toxic_lost
FROM sequences JOIN {cells} USING (mask)
WHERE steps <> ''
GROUP BY part, steps, filter
"""


@F.pandas_udf(T.IntegerType())
def text_mask(texts: pd.Series) -> pd.Series:
    """Bits of the filters that look at one text: A under 200 words, B under half
    of them distinct, C over 3% capitals, D one of the characters #$%&*|.

    Takes UTF-8 bytes, which Python splits at ASCII white space only."""
    def mask(text: bytes) -> int:
        words, number = text.split(), len(text.translate(None, LATER_BYTES))
        capitals = len(text) - len(text.translate(None, CAPITALS))
        fails = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * number, MARKS.search(text) is not None
        return sum(failed << bit for bit, failed in enumerate(fails))

    return texts.map(mask)


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents counted by language and
    by the filters that they fail.

    Copies fail the other filters alike, so they are counted per text, and only
    the one with the smallest id passes the filter for copies."""
    text = F.coalesce("text", F.lit(""))
    # Null ids are above all others.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select(number.alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), text_mask(text.cast("binary")).alias("mask"))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*[F.max((F.col(name) == 1).cast("int")).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))])
    flag = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    marked = join_groups(rows, marks, "doc_id", "left").select("doc_id", "digest", "part", "mask", flag("good"), flag("toxic"))

    alike = ["digest", "part", "mask", "good", "toxic"]
    same_id = marked.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    texts = same_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    # A text has a row per part and label here, however many copies it has.
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    original = F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("mask").alias("mask"), F.col("original").alias("n")),
        F.struct((F.col("mask") + COPY).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
    )
    cells = texts.withColumn("original", original).select("part", "good", "toxic", F.inline(split))
    return cells.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit(cells: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`mask_cells`.

    ``kept, removed, redundant, unique_fails, good_lost, toxic_lost`` count
    documents: left after this step, removed by it, failing its filter but
    removed before, failing no other filter, and the good and toxic ones among
    the removed. ``shapley`` is what the step's filter removes, summed over all
    orders. A part without documents has no rows."""
    spark = cells.sparkSession
    letters = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(1 << bit).alias("bit")) for bit, letter in enumerate(FILTERS)])
    masks = spark.range(1 << len(FILTERS)).select(F.col("id").cast("int").alias("mask"), letters.alias("letters"))
    sequences = spark.sql(STEPS, masks=masks, cells=cells)
    orders = spark.createDataFrame([("".join(order),) for order in permutations(FILTERS)], "filter_order string")
    steps = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumn("steps", F.expr("substring(filter_order, 1, step)"))
    removals = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return sequences.join(F.broadcast(steps), "steps").withColumn("shapley", removals).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters over ``docs`` (``doc_id, text, lang``) with the
    marks in ``labels`` (``doc_id, quality, toxic``); see :func:`audit`.

    Null texts are empty, and a null language is the part ``''``. Every row
    counts: rows with the same id are no copies of each other unless a smaller id
    has their text. A document without labels is neither good nor toxic, and one
    labelled twice has what either label says. Null ids are above all others."""
    return audit(mask_cells(docs, labels))
