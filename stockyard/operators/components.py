"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import shared_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: those above each node, or those below it."""
    both = edges.union(edges.select("v", "u")) if large else edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    hung = both.join(least, "u")
    if large:
        moved = hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``u``, ``v``): ``node`` and ``root``, its smallest node.

    Each round replaces edges by stars around smaller nodes, which keeps the components
    and takes few rounds even for long chains. Only counts come to the driver; the edges
    of a round are checkpointed, so a lost executor costs no more than that round.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == state or not size[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = size
        edges = _stars(_stars(edges, True), False).checkpoint()
