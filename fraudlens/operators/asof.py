"""As-of joins: what had happened to a key by a given moment, however long its history.

A plain window over a key puts its whole history into one task, and a range join pairs
every question with every event before it. Here time is cut into slices. Within a slice of
one key, running aggregates answer each question; what happened in earlier slices comes
from one row per slice. The largest task holds one slice of one key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000

#: How each aggregate is taken, and how two of its results become one.
KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def as_of(questions: DataFrame, events: DataFrame, key: str, at: str, time: str,
          found: Mapping[str, tuple[str, Column]], slice_us: int = HOUR_US) -> DataFrame:
    """The rows of ``questions`` with aggregates over their key's events up to and including their time.

    ``at`` and ``time`` name the whole-number times of questions and events, in
    microseconds. ``found`` gives for each new column a kind (sum, max or min) and what to
    aggregate. Without events it is null, and so it is for questions without a key.
    """
    wanted = [f"_f{k}" for k in range(len(found))]
    kinds = [KINDS[kind] for kind, _ in found.values()]
    values = events.select(
        F.col(key).alias("_key"), F.col(time).alias("_t"), *[c.alias(name) for name, (_, c) in zip(wanted, found.values())]
    ).where("_key is not null and _t is not null")
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = questions.where(known).select(F.col(key).alias("_key"), F.col(at).alias("_t"), F.struct("*").alias("_row"))
    both = values.unionByName(asked, allowMissingColumns=True).withColumn("_slice", F.floor(F.col("_t") / slice_us))

    until = Window.partitionBy("_key", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = both.select("_key", "_slice", "_row", *[take(c).over(until).alias(c) for (take, _), c in zip(kinds, wanted)])
    slices = both.groupBy("_key", "_slice").agg(*[take(c).alias(c) for (take, _), c in zip(kinds, wanted)])
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("_key", "_slice", *[take(c).over(earlier).alias(f"{c}_before") for (take, _), c in zip(kinds, wanted)])
    answered = inside.where("_row is not null").join(before, ["_key", "_slice"]).select(
        "_row.*", *[join(F.col(c), F.col(f"{c}_before")).alias(name) for (_, join), c, name in zip(kinds, wanted, found)]
    )
    return answered.unionByName(questions.where(~known), allowMissingColumns=True)
