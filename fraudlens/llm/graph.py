"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour ``low`` of its u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node with a link; the component is its smallest id.

    ``edges`` has two id columns; direction, repeats, self-links and nulls don't
    matter. Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The edges stay
    no more than they were and end as one star per component, after a number of
    steps that grows with the logarithm of the longest path. A node with many
    links is spread over tasks: minima combine before the shuffle, and the join
    can be split by Spark's skew handling.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    now = stored(now.where("u > v").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id")).unionByName(
                now.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        small = _nearest(large).select(
            F.explode(
                F.array(
                    F.struct(F.col("u"), F.col("low").alias("v")),
                    F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                )
            ).alias("e")
        )
        now = stored(small.select("e.*").where("u > v").distinct(), "edges")
