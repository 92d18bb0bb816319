"""Mixing of sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str):
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in order of their code points, null last, take the weights in turn. They
    divide ``share`` times the total size by weight; none gets more than ``most``
    times its own size, and what it leaves goes to the others by weight. The targets
    follow from one level L as min(weight * L, cap): with the sources in order of
    cap / weight, L is the largest level that any count of full sources implies.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    per = per.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights)))
    per = per.withColumn("cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    full = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(all_rows)
    per = per.withColumn("level", (share * total - F.coalesce(full, F.lit(0.0))) / open_weight)
    target = F.least("cap", F.col("weight") * F.max("level").over(all_rows))
    return per.select("source", "source_size", target.alias("target"))


def copies_to_take(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """(id, size, source_size, target, copies) of every row of ``docs``, plus its columns ``keep``.

    A document of a source with repetition rate r is taken floor(r) times, and once
    more with the probability of the remaining fraction. The draw hashes the seed, id
    and text, so reruns agree and repeated rows share it. Sizes are words: a null or
    blank text has none and doesn't count, but is taken like the rest of its source.
    A null source is a source of its own; a source without words is taken 0 times.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) * F.lit(2.0**-53)
    rows = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), word_count(text_col).alias("_size"), draw.alias("_draw"), *keep
    )
    sizes = rows.select(F.col("_source").alias("source"), F.col("_size").alias("size"))
    per_source = stored(source_targets(sizes, weights, share, most), "targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    per_source = per_source.withColumnRenamed("source", "_target_of")
    return rows.join(per_source, F.col("_source").eqNullSafe(F.col("_target_of"))).select(
        F.col("_id").alias("id"),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.floor(rate) + F.when(F.col("_draw") < rate - F.floor(rate), 1).otherwise(0)).cast("int").alias("copies"),
        *keep,
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with unchanged columns."""
    whole = docs.select(F.struct("*").alias("_row"))
    taken = copies_to_take(whole, f"_row.{id_col}", f"_row.{text_col}", f"_row.{source_col}", keep=["_row"], **options)
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
