"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.fs import materialise
from .scaling import join_groups


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a`` and
    ``b``); the component is its smallest node.

    Each step ties all neighbours of a node to the smallest of them, first the
    larger neighbours and then the others, until every component is a star.
    Steps grow with the logarithm of the longest path. Only a count and a
    checksum reach the driver."""
    pair = lambda high, low: [F.col(high).alias("a"), F.col(low).alias("b")]
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = materialise(links.where("a <> b").select(high, low).distinct(), "links")
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(*pair("b", "a")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = materialise(join_groups(both, smallest, "a").where("b > a").select(*pair("b", "m")).distinct(), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_groups(large, smallest, "a").where("b <> m").select(*pair("b", "m"))
        stars = materialise(small.unionByName(smallest.select(*pair("a", "m"))).distinct(), "links")
        last, state = state, _state(stars)
        if state == last:
            break
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")).first()
    return row["n"], row["sum"]
