"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes. The large-star step links every
larger neighbour of a node to the smallest node around it; the small-star
step does the same with the smaller neighbours. Both keep the components as
they are and halve the distances, so even a chain of millions of nodes
settles in a few rounds, with never more links than at the start. Each step
is a grouped minimum, which Spark aggregates before it shuffles, and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import fresh_dir


def _linked_to_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``low``: the smallest of a node and all its neighbours in ``pairs``."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(lowest.select("node", F.least("node", "low").alias("low")), "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    # Larger neighbours move to the smallest node; they see this node from their own side.
    moved = _linked_to_smallest(both).where(F.col("other") > F.col("node"))
    return moved.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _linked_to_smallest(links)
    others = near.where(F.col("other") > F.col("low")).select(
        F.col("other").alias("node"), F.col("low").alias("other")
    )
    return others.unionByName(near.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per linked node; the component is its smallest node.

    ``left`` and ``right`` name the two ends of a link, of one orderable type.
    Links with a null end and links from a node to itself are ignored, and
    nodes without any other link do not appear.
    """
    spark = links.sparkSession
    root = fresh_dir(spark, "scratch", "components")
    now = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    )
    before, step = None, 0
    while True:
        path = f"{root}/{step}"
        (now.distinct() if step == 0 else _small_star(_large_star(now))).write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if tuple(state) == before:
            break
        before, step = tuple(state), step + 1
    members = now.select("node", F.col("other").alias("component"))
    return members.unionByName(now.select(F.col("other").alias("node"), F.col("other").alias("component"))).distinct()
