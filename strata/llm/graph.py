"""Connected components of a link table, by rounds of joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import stored


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links; equal for equal link sets."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node on a link, root being the smallest node that it reaches.

    ``links`` has columns ``a`` and ``b``.  Each round hangs larger neighbours, then smaller ones, on the smallest
    node of their neighbourhood, until every component is a star.  Neighbourhoods are never collected: a node with
    very many links is a hot join key, which adaptive execution splits.  Each round is stored, so that lineage stays short.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(moved.select("l.*").where("a <> b").distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
