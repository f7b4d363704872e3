"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Every node alternately hands its larger and its smaller neighbours over to the smallest one it knows, until all point at
    the smallest of their group.  That takes few rounds (their number grows with the logarithm of the longest chain), and
    no node's neighbours are gathered in one place.
    """
    edges, before = settle(_toward_smaller(links), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _toward_smaller(larger)
        first = smaller.groupBy("a").agg(F.min("b").alias("least"))
        handed = smaller.join(first, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = settle(_toward_smaller(handed.unionByName(first.select("a", F.col("least").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _toward_smaller(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
