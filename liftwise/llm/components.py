"""Connected components of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.llm.stages import stored


def components(links: DataFrame) -> DataFrame:
    """From links (`a`, `b`), each linked id but the smallest of its component: `id` and `component_id`, the smallest.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node next to it. Rounds end when links no longer change; their
    number grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high > low").distinct(), "links")
    def unfinished() -> bool:
        ends = edges.select(F.col("high").alias("node"), F.lit(2).alias("n")).unionByName(
            edges.select(F.col("low").alias("node"), F.lit(0).alias("n")).distinct())
        # A node may be the high end of one link, or the low end of any number.
        return not ends.groupBy("node").agg(F.sum("n").alias("n"), F.min("n").alias("low")).filter("n > 2 or n = 2 and low = 0").isEmpty()

    while unfinished():
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("least"))
        large = both.join(lowest, "node").filter("near > node").select(
            F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
        edges = stored(small.select("edge.*").filter("high > low").distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
