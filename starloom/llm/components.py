"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each ``a``, the least node among itself and its partners ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Two steps alternate until nothing changes: every node hands the larger ones
    among its partners to the least one, then the smaller ones (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Minima are combined
    before they are shuffled, and the joins can be split where one node has very
    many partners, so a large group never meets in one task.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(spark, links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbour(both), "a").where("b > a")
        large = large.select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is least among its partners keeps its link to the larger one.
        large = large.where("a <> b").distinct()
        lowest = _lowest_neighbour(large)
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        links = stored(spark, small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
