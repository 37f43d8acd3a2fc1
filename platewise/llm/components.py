"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.common import cut


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("a").agg(F.min("b").alias("root")), "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("root", "a").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    rooted = _least_neighbour(links)
    ends = F.explode(F.array("a", "b"))
    return rooted.select(ends.alias("a"), F.col("root").alias("b")).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``) that is not its component's smallest.

    ``component`` is the smallest node reachable. Alternates large-star and
    small-star steps until nothing changes, which takes a number of steps that
    grows with the logarithm of the longest chain; the links never grow in
    number. Each step is checkpointed, so a lost executor costs one step.
    Links of a node to itself and repeated links change nothing; null ends are
    dropped; no links give an empty result.
    """
    links = cut(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(links)
    while before[0]:
        links = cut(_small_star(_large_star(links).distinct()))
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
