"""Connected components of a graph given as a table of links, entirely on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fundlens.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``: never null), where
    ``component`` is the smallest node that can be reached.

    Two steps alternate until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Links only ever get re-hung, so their number
    doesn't grow, and the rounds are few even for long chains. A node with very many neighbours
    costs one aggregate and one join, in which its rows can be dealt to several tasks.
    """
    links = checkpointed(_ordered(links.select("a", "b")))
    known = _contents(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _ordered(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(least, "a")
        smaller = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", F.col("least").alias("b")))
        fresh = checkpointed(_ordered(smaller))
        found = _contents(fresh)
        if found == known:
            roots = fresh.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return fresh.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        links, known = fresh, found


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its larger node first; no loops."""
    return (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _contents(links: DataFrame) -> Row:
    """The number of links and the sum of their hashes: equal for equal sets of links."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
