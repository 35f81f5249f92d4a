"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a``, ``b``); the root is the component's smallest node.

    Every pass takes the smallest label among a node's neighbours and then
    that label's own label, so the number of passes grows with the logarithm
    of a component's width.  Labels are checkpointed, which keeps the plan
    short and survives lost executors.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("low"))
        merged = labels.join(near, "node").select("node", F.least("root", "low").alias("root"), F.col("root").alias("before"))
        above = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
        following = merged.join(above, "root").select("node", F.col("top").alias("root"), "before").checkpoint()
        labels = following.select("node", "root")
        if following.where("root != before").isEmpty():
            return labels
