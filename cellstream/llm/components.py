"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high"))
    near = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(near, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _below_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(near, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(near).distinct()


def connected_components(links: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    The two star steps alternate until nothing changes, which takes a number of passes that grows
    with the logarithm of the number of nodes.  Each pass is written to the shared checkpoint
    folder, so the plan stays short and a lost executor costs one pass at most.  Links with a null
    end and links of a node to itself count as none."""
    links = links.where(F.col(one) != F.col(other))
    links = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = materialize(_below_smallest(_toward_smallest(links)), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
