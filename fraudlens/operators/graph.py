"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.plans.workspace import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) of every node with an edge; ``root`` is the smallest node it is connected to.

    ``edges`` has two columns of one type; direction, repeats and self-links don't matter,
    and edges with a null are left out. Each round makes every edge point to a smaller node:
    a node passes its smallest neighbour on to its larger neighbours, then to its smaller
    ones. The edges end as one star per component after a number of rounds that grows with
    the logarithm of the longest path. Every round is stored, so a lost executor repeats a
    part of one round only. Minima combine before the shuffle, so a node with very many
    edges doesn't gather in one task.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = stored(links.where("high > low").distinct(), "links")
    seen = None
    while True:
        # Equal counts and checksums mean that the round changed nothing.
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high") % 1_000_003)).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        up = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high")
        down = down.select("high", F.col("least").alias("low")).unionByName(down.select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = stored(down.where("high > low").distinct(), "links")
    roots = links.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node")
    return roots.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
