"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewise.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, component) for each linked node; component is its smallest node.

    Each pass joins every node's neighbours to the smallest of them, so chains shorten by halves, and
    each pass is written, so that its lineage ends there. Links with a null end and links from a node
    to itself are ignored. No links give no rows.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = _state(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = written(large.distinct(), "large-stars")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), "least")
        stars = written(small.union(least).distinct().toDF("node", "root"), "small-stars")
        now = _state(stars)
        if now == seen:
            return stars.union(stars.select("root", "root").distinct()).toDF("node", "component")
        seen = now


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node") % 1000003)).first())
