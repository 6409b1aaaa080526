"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights import session


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)`: each node of an undirected edge list `(src, dst)` with its smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each step relinks nodes to the smallest node of their neighbourhood, so
    every component shrinks to a star around its smallest node in a number of
    rounds that grows with the logarithm of its size, not with its diameter.
    Minima combine on the map side, so a node with very many links makes no
    large task. Repeated edges and self-links are fine; edges with a null end
    are ignored; no edges give no rows. Each round is checkpointed to the
    shared checkpoint folder.
    """
    session.ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("src is not null and dst is not null")
    links = _distinct(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))).checkpoint()
    alone = links.where("u = v").select("u", "v")
    links, before = links.where("u > v"), None
    while (now := _signature(links)) != before:
        links, before = _small_star(_large_star(links)).checkpoint(), now
    return (
        links.unionByName(links.select(F.col("v").alias("u"), "v"))
        .unionByName(alone)
        .groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("component"))
    )


def _distinct(links: DataFrame) -> DataFrame:
    return links.select("u", "v").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        links.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct(both.where("b > a").join(low, "a").select(F.col("b").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(moved.unionByName(low.select("u", F.col("m").alias("v"))))


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
