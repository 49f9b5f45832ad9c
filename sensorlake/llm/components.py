"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable), for every node with a link.

    `links` has the long columns a and b, in any direction; loops and repeats do no harm, and
    rows with a null are ignored. Each round hangs the larger neighbours of every node on its
    smallest neighbour, then does the same with the smaller ones, until nothing changes. The
    number of rounds grows with the logarithm of the longest chain. Every round is
    checkpointed, so a lost executor costs one round, and the lineage stays short."""
    links = _downhill(links.select(F.col("a").cast("long"), F.col("b").cast("long"))).checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hang(both, F.col("b") > F.col("a"))
        links = _hang(links, F.lit(True)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select("b", "b").distinct()
    )


def _downhill(links: DataFrame) -> DataFrame:
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.distinct()


def _hang(links: DataFrame, moved: Column) -> DataFrame:
    """Link each chosen neighbour b of a node a, and a itself, to the smallest of a's neighbours and a."""
    low = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"))
    moved_links = links.filter(moved).join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downhill(moved_links.unionAll(low.select(F.col("node").alias("a"), F.col("low").alias("b"))))
