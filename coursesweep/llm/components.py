"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesweep.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): for each node of ``links`` (a, b) the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours the smallest one it knows, then its smaller ones. Links only
    ever get replaced, so the table never grows, and the number of steps grows
    with the logarithm of the longest path.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        edges = stored(
            larger.join(least, "node").select(F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("least").alias("low")).union(
                least.select("node", F.col("least").alias("low"))
            ).where("node != low").distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)
