"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglog.llm.common import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    In each pass every node hands the smallest node it knows to its neighbours,
    first to the larger ones, then to the smaller ones.  The links of a component
    turn into a star around its smallest node in a number of passes that grows
    with the logarithm of its size.  Smallest nodes are found by aggregation, so a
    node with very many links is never gathered in one task.
    """
    one, two = F.col(a).cast("long"), F.col(b).cast("long")
    nodes = links.select(F.explode(F.array(one, two)).alias("node")).distinct()
    links = links.where(one != two).select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = written(
            large.join(low, "u").select(F.explode(F.array(F.col("u"), F.col("v"))).alias("u"), F.col("low").alias("v"))
            .where("u > v").distinct(), "components")
        # A star: no node that points to a smaller one is pointed to, and none points to two.
        centres = small.select(F.col("v").alias("u")).distinct()
        if small.join(centres, "u", "left_semi").isEmpty() and small.groupBy("u").count().where("count > 1").isEmpty():
            break
        links = small
    return nodes.join(small.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias("component"))
