"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is its component's least node.

    Each round points the neighbours of a node to the least of them, first the larger neighbours,
    then the smaller, so a component of any shape turns into a star in a few rounds. Only minima
    are gathered per node; links are never collected, and a node with very many links is split
    by the skew handling of the joins. Roots themselves are listed too.
    """
    edges = stored(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(spark, small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
