"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node and root.

    `links` has two columns of ids, in any order. Each turn hangs the neighbours of a node under the
    smallest of them, first the larger ones and then the smaller ones, until every node hangs under
    one other that is free itself. Turns grow with the logarithm of a component's size. Only minima
    and counts are gathered by node, so a node with very many links is no burden to a single task.
    Tables of nodes are joined by sorting: broadcast, those of all turns would fill the driver's memory.
    """
    one, other = (F.col(name) for name in links.columns)
    edges = stored(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root")).filter("node != root").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nodes = stored(
            both.groupBy("node").agg(F.min("root").alias("least"), F.count_if(F.expr("root < node")).alias("below"), F.count("*").alias("n"))
        )
        if nodes.filter("below > 0 and n > 1").isEmpty():
            return edges
        least = nodes.select(F.col("node").alias("root"), F.least("node", "least").alias("least"))
        larger = edges.join(least.hint("merge"), "root").select("node", F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least.hint("merge"), "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "root")).filter("node != root").distinct())
