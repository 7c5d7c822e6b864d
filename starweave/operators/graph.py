"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.sources.scratch import save_and_reload, splittable


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, one row per link (any
    direction, repeats and self-links allowed, rows with a null are ignored).
    Returns ``node`` and ``component`` (the smallest node reachable) for every
    node that is linked to a smaller one; all other nodes are their own
    component.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours and
    itself.  Long chains are halved again and again, so the number of rounds
    grows with the logarithm of the longest chain.  No step holds a node's
    neighbours together in one task, and the driver sees only two numbers a round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = save_and_reload(_directed(links.select(a.alias("_a"), b.alias("_b"))))
    before = _signature(edges)
    while before[0]:
        edges = save_and_reload(_link_smaller(_link_larger(edges)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _directed(pairs: DataFrame) -> DataFrame:
    """Distinct links as (u, v) with u > v."""
    return pairs.where("_a <> _b").select(
        F.greatest("_a", "_b").alias("u"), F.least("_a", "_b").alias("v")).distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(splittable(smallest), "u").where("v > u").select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(splittable(smallest), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionAll(smallest.select("u", F.col("m").alias("v"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head())
