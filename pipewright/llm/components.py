"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that isn't the least of its component.

    Each step links a node's neighbours to the least of them, first the larger ones, then
    the smaller ones, until every node hangs directly on its component's least node; the
    number of steps grows with the logarithm of the longest path. Each step's tables are
    stored, also the least neighbours: joins with a stored table can be split where
    one node has a large share of the links.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = stored(edges.distinct())

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())

    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = stored(both.groupBy("node").agg(F.min("component").alias("least")))
        larger = both.join(least, "node").where("component > node")
        larger = larger.select(F.col("component").alias("node"), F.least("least", "node").alias("component")).distinct()
        larger = stored(larger)
        least = stored(larger.groupBy("node").agg(F.min("component").alias("least")))
        smaller = larger.join(least, "node").where("component > least").select(F.col("component").alias("node"), "least")
        edges = smaller.unionByName(least).distinct().withColumnRenamed("least", "component")
        edges = stored(edges)
        before, now = now, state(edges)
    return edges
