"""Connected components of a graph given as links, by alternating star steps.

Every round links each node to the smallest node among its neighbours (first
for its larger, then for its smaller neighbours) until each component is a
star around its smallest member.  A round is two grouped minima with map-side
combining and two joins, which spread the links of a node with very many over
tasks; the rounds needed grow with the logarithm of the longest path.  Each round's links are checkpointed into the shared folder, so
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.llm.rows import look_up
from billspark.sources.storage import cut_lineage


def _towards_least(links: DataFrame, total: int) -> DataFrame:
    """Link ``a`` and all its ``b`` to the least of them; ``links`` go from ``a`` to ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("b"), F.count(F.lit(1)).alias("n"))
    least = least.select("a", F.least("a", "b").alias("value"), "n")
    return look_up(links, least, ["a"], total).withColumnRenamed("value", "least")


def _stamp(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` holds numeric columns ``a`` and ``b``; direction, repeated links,
    links of a node to itself and links with a null end do not matter.  A node
    with no link to another one is absent from the result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.where("a > b").distinct())
    stamp = _stamp(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        total = stamp[0]  # about as many links as there are on the way
        large = (_towards_least(both, total).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a > b").distinct())
        small = _towards_least(large, total)
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b")))
                 .where("a > b").distinct())
        links = cut_lineage(small)
        before, stamp = stamp, _stamp(links)
        if stamp == before:
            break
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("id"), F.col("b").alias("component"))
                       .distinct())
