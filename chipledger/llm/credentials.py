"""Credentials in texts, and multipart credentials linked by position.

Some parts of a credential are plain by themselves: an assignment to a name
like ``password``, an access key id, a long hex string. Others are weak: a bare
40-character string may be a secret key or anything else, and an endpoint URL
is harmless alone. An interval join links the parts of one document, and weak
parts are reported only where their complements lie close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.fs import materialise

#: Kind, pattern of what comes before the value, pattern of the value, and
#: the fewest characters of the value. Kinds are listed in their sort order.
#: An assignment that is too short still uses up its text, so its length is
#: tested afterwards; a run that is too short can hold no longer one.
BASE = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    ("access", "", r"AKIA[A-Z0-9]{12,}", 16),
    ("hex", "", r"[0-9a-f]{32,}", 32),
]
WEAK = [
    ("key", "", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 40),
    ("endpoint", "", r"""https?://[^\s"'<>]+""", 10),
]
KINDS = [kind for kind, *_ in BASE + WEAK]
#: Characters between parts that still belong to one credential.
REACH = 300
#: Marks put around matches. They are noncharacters, which no pattern matches.
OPEN, VALUE, CLOSE, OTHER = "﷐", "﷑", "﷒", "﷓"


def text_hash(text: Column) -> Column:
    """Tells texts of the same document id apart."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All matches of all kinds: ``doc_id, text_hash, kind, start, end`` in code
    points.

    Matches are marked in the text, the text is cut at the marks, and a running
    sum of the lengths of a document's cuts gives the positions."""
    clean = F.translate(F.coalesce(F.col(text_col), F.lit("")), OPEN + VALUE + CLOSE, OTHER * 3)

    def marked(kind: str, before: str, value: str, least: int) -> Column:
        text = F.regexp_replace(clean, f"({before})({value})", f"{OPEN}$1{VALUE}$2{CLOSE}")
        return F.struct(F.lit(kind).alias("kind"), F.lit(least).alias("least"), text.alias("text"))

    hits = (
        docs.select(F.col(id_col).alias("doc_id"), text_hash(F.col(text_col)), F.inline(F.array(*[marked(*k) for k in BASE + WEAK])))
        .where(F.contains("text", F.lit(OPEN)))
    )

    def measure(cut: Column, i: Column) -> Column:
        match = F.when(i > 0, F.substring_index(cut, CLOSE, 1)).otherwise("")
        return F.struct(
            F.length(cut).alias("length"), F.length(match).alias("match"), F.length(F.substring_index(match, VALUE, -1)).alias("value")
        )

    # A document that was delivered twice has each cut twice, and one counts.
    text_of = ["doc_id", "text_hash", "kind"]
    cuts = hits.select(*text_of, "least", F.posexplode(F.transform(F.split("text", OPEN), measure)).alias("i", "cut"))
    cuts = cuts.repartition(*text_of).dropDuplicates([*text_of, "i"])
    # The first cut has no marks, every other one has VALUE and CLOSE.
    before = Window.partitionBy(*text_of).orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    own = F.col("cut.length") - F.when(F.col("i") > 0, 2).otherwise(0)
    return (
        cuts.withColumn("start", F.sum(own).over(before))
        .where((F.col("i") > 0) & (F.col("cut.value") >= F.col("least")))
        .select(*text_of, "start", (F.col("start") + F.col("cut.match") - 1).alias("end"))
    )


def near(parts: DataFrame, others: DataFrame, reach: int = REACH) -> DataFrame:
    """Parts that begin within ``reach`` characters of one of ``others``, in the
    same document. Each interval around the others is laid on a grid, so that
    the join meets only neighbours and keeps each part at most once."""
    cell = F.floor(F.col("start") / reach)
    low, high = F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach
    around = others.select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"), low.alias("_low"), high.alias("_high"),
        F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach))).alias("_cell"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text"))
    inside = (cell == F.col("_cell")) & F.col("start").between(F.col("_low"), F.col("_high"))
    return parts.join(around, same & inside, "left_semi")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of credentials: ``doc_id, text_hash, kind, start, end``, end exclusive.

    ``assign``, ``access`` and ``hex`` are always reported; matches of one kind
    don't overlap. A ``key`` is reported near an access key id, an ``endpoint``
    near both an access key id and a secret (``assign`` or reported ``key``).
    Null and empty texts have no spans. Ids may be null or repeat: rows with the
    same id and text count once, and different texts of an id are searched each
    by itself; :func:`text_hash` tells them apart.
    """
    found = materialise(candidates(docs, id_col, text_col), "secret-candidates")
    of = lambda *kinds: found.where(F.col("kind").isin(*kinds))
    keys = near(of("key"), of("access"))
    endpoints = near(near(of("endpoint"), of("access")), of("assign").unionByName(keys))
    return of(*[kind for kind, *_ in BASE]).unionByName(keys).unionByName(endpoints)


def span_list(base_only: bool) -> Column:
    """Aggregate a document's spans to ``kind:start:end``, comma-joined, by
    start and then kind."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    kept = F.when(F.col("kind").isin(*[kind for kind, *_ in BASE]), span) if base_only else span
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(F.collect_list(kept)), text), ",")
