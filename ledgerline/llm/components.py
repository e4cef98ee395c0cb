"""Connected components of large link tables, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: two longs) can reach.

    Returns ``node`` and ``component`` for every node but the smallest of each component.  A step first
    points each node's larger neighbours at its smallest one, then its smaller neighbours; the number of
    steps grows with the logarithm of the longest chain.  Links to itself and null ends are ignored.
    """
    edges = reliable_checkpoint(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct())
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        ends = edges.unionAll(edges.select("component", "node")).toDF("node", "other")
        smallest = ends.groupBy("node").agg(F.min("other").alias("least"))
        large = (ends.join(smallest, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("component")).distinct())
        smallest = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(smallest, "node").where("component > least").select("component", "least")
        edges = reliable_checkpoint(small.unionAll(smallest).toDF("node", "component").distinct())
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
