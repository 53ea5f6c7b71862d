"""Allow and block verdicts for URLs.

Hand-kept rules decide the URLs they fit. Gradient-boosted trees on lexical
features judge the others; they are trained on labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .scaling import join_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_share", "suffix_hosts"]
#: Labelled URLs per class that the trees learn from, about; more are sampled by hash.
TRAINING_ROWS = 20_000


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(rules: Sequence[str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null.

    A rule like ``example.com/de/`` fits its host and all subdomains where the
    path starts with the rule's path."""
    def fits(rule: str) -> Column:
        at = rule.index("/")
        name = F.lit("." + rule[:at])
        return F.endswith(F.concat(F.lit("."), "host"), name) & F.startswith("path", F.lit(rule[at:]))

    choices = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*choices, F.lit(None).cast("string"))


def lexical(pages: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` to rows with ``url, host, path``.

    The suffix is the last two labels of the host. Its share of all rows and
    its number of hosts are counted over the whole table."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda char: (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size
    shares = F.transform(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), share)
    rows = pages.withColumns({
        "suffix": F.substring_index("host", ".", -2),
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": count(F.col("path"), "/[^/]"),
        "labels": count(F.col("host"), "[^.]+"),
        "digit_ratio": count(url, "[0-9]") / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": count(url, "[?&][^=&#]*="),
        "hyphens": count(F.col("host"), "-"),
    })
    by_suffix = rows.groupBy("suffix").agg(F.count(F.lit(1)).alias("_pages"), F.approx_count_distinct("host").alias("_hosts"))
    total = rows.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counted = join_groups(rows, by_suffix, "suffix")
    return counted.withColumns({
        "suffix_share": F.col("_pages") / max(total, 1), "suffix_hosts": F.log1p(F.col("_hosts").cast("double")),
    }).drop("_pages", "_hosts", "suffix")


def train(labelled: DataFrame, rows: int = TRAINING_ROWS):
    """Fit boosted trees to rows with :data:`FEATURES` and ``label`` (1: block).

    About ``rows`` of each class are drawn, and at least its first in the order
    of hashes, so that a rare class is never missed. Classes weigh the same in
    all. Returns None unless both occur."""
    draw = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1_000_000
    classes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(draw).alias("first")).collect()
    if len(classes) < 2:
        return None
    by_class = lambda values: F.when(F.col("label") == 1, values[1.0]).otherwise(values[0.0])
    part = draw <= by_class({r["label"]: max(r["first"], rows / r["n"]) for r in classes})
    sample = materialise(labelled.where(part).select(*FEATURES, "label"), "url-sample")
    drawn = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    sample = sample.withColumn("weight", by_class({label: sum(drawn.values()) / 2 / n for label, n in drawn.items()}))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(sample)


def judge(
    pages: DataFrame, block: Sequence[str], allow: Sequence[str], labelled: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Verdict of every URL: ``page_id, host, path, rule, verdict, score``.

    ``labelled`` has ``url`` and ``label`` (1.0: block, 0.0: allow); without it,
    the URLs that rules decide serve as labels. ``score`` is the trees'
    probability of blocking; a URL without a rule is blocked from 0.5 on. If
    the labels hold one class only, such URLs are allowed with score 0. Null
    URLs are judged like empty ones. Repeated rows get a verdict each.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), url.alias("url"), host(url).alias("host"), path(url).alias("path"))
    ruled = parsed.withColumn("rule", matching_rule([*block, *allow]))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block))
    rows = materialise(lexical(ruled), "url-features")
    if labelled is None:
        known = rows.where("rule IS NOT NULL").withColumn("label", blocked.cast("double"))
    else:
        url = F.col("url")
        known = lexical(labelled.select("url", "label", host(url).alias("host"), path(url).alias("path")))
    model = train(known)
    if model is None:
        scored = rows.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    verdict = F.when(F.coalesce(blocked, F.col("score") >= 0.5), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
