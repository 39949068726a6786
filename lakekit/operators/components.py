"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import reuse


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per ``node``, the smallest of itself and the nodes linked from it."""
    return links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, first``: every node of ``links`` (columns ``node, other``) with the smallest node it is connected to.

    Links are moved in two alternating steps, first every larger neighbour to
    a node's smallest one, then every smaller neighbour, until each group is a
    star around its smallest node. The number of links never grows and the
    rounds grow with the logarithm of the longest chain. Nodes may have any
    type that can be ordered; a link with a null end connects nothing.
    """
    whole = links.where(F.col("node").isNotNull() & F.col("other").isNotNull())
    nodes = reuse(whole.select("node").union(whole.select("other")).distinct())
    down = lambda df: df.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    stars, seen = reuse(down(whole)), None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        both = stars.union(stars.select("other", "node"))
        larger = both.join(_to_smallest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        larger = reuse(down(larger))
        low = _to_smallest(larger)
        smaller = larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        stars = reuse(down(smaller.union(low)))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("other", "node").alias("first"))
