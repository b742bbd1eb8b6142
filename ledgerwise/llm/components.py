"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; the component is its smallest node.

    ``links`` has two columns of one type. Rounds of large-star and small-star steps (Kiveris
    et al., 2014) hang every node under smaller and smaller neighbours until only stars are
    left. Each step is a minimum per node and a join, so a node with any number of links is
    never gathered; the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    tree = cut_lineage(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct())
    mark = None
    while True:
        both = tree.union(tree.select("lo", "hi")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("hi"), F.col("low").alias("lo")).distinct()
        low = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(low, "hi").select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")), F.struct("hi", F.col("low").alias("lo")))).alias("link"))
        tree = cut_lineage(small.select("link.*").where("hi > lo").distinct())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == mark:
            return tree.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(tree.select("lo", "lo").distinct())
        mark = now
