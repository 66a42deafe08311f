"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has a link to another: ``node`` and ``component``, its smallest node.

    Every round points each node's larger neighbours at its smallest one, then its smaller neighbours
    too, so that paths shorten and the rounds grow with the logarithm of the longest path. A round is
    joins and partial minima only: a node with many links costs no single task. Links with a null end,
    links from a node to itself and repeated links are ignored.
    """
    seen = None
    links = stored(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "components",
    )
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen or size[0] == 0:
            break
        seen = size
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        far = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(near.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
