"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`links` (a, b) as (node, component): the smallest node that links lead to.

    Every round takes the smallest label among neighbours and then the label of
    that label, so rounds grow with the logarithm of the longest path. Rows of
    a node with very many links are reduced before they meet.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both)
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offered"))
        nearer = stored(labels.join(offered, "node").select("node", F.col("component").alias("old"), F.least("component", "offered").alias("component")))
        ahead = nearer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(nearer.join(ahead, "component").select("node", "old", F.least("component", "next").alias("component")))
        if labels.where("component < old").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("old")
