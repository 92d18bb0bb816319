"""How far payments and detector signals have moved from the past, month by month.

Fixed thresholds fit the data they were set on. This report compares each month with all
earlier ones, so that thresholds are measured anew when a signal has moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.plans.workspace import stored

NUMBERS = ("amount", "ground_speed_mph", "txn_count_60s", "z_score")
TEXTS = ("merchant_category", "country")


def _difference(upto: list[Column], total: list[Column], k: int) -> Column:
    """Share of month ``k``'s values less the share of earlier months' values, from counts up to each month."""
    now = F.try_divide(upto[k] - upto[k - 1], total[k] - total[k - 1])
    return F.abs(now - F.try_divide(upto[k - 1], total[k - 1]))


def signal_shift_report(scores: DataFrame) -> DataFrame:
    """(month, field, null_share, shift) of every month but the first.

    ``shift`` runs from 0, the same distribution as in all earlier months, to 1. For numbers
    it is the largest distance between the two cumulative distributions, for texts half the
    sum of the differences of all values' shares. It is null if a side has no values.

    Payments are counted by value first. Numbers are then summed up in order within ranges
    of values, each starting from the sum of the ranges before it, so no task needs a whole field.
    """
    none = lambda kind: F.lit(None).cast(kind)
    values = [F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("number"), none("string").alias("text")) for c in NUMBERS]
    values += [F.struct(F.lit(c).alias("field"), none("double").alias("number"), F.col(c).alias("text")) for c in TEXTS]
    month = F.trunc(F.col("transaction_timestamp").cast("date"), "month")
    counts = scores.select(month.alias("month"), F.inline(F.array(*values))).groupBy("field", "number", "text", "month").agg(F.count("*").alias("n"))
    # A stored range number stays the same when a task is repeated; equal values share a range.
    counts = stored(counts.repartitionByRange("field", "number", "text").withColumn("part", F.spark_partition_id()), "value_counts")
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    nulls = counts.groupBy("month", "field").agg((F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)) / F.sum("n")).alias("null_share"))

    months = [r.month for r in counts.select("month").distinct().orderBy("month").collect()]  # one per month
    if len(months) < 2:
        return nulls.select("month", "field", "null_share", none("double").alias("shift")).limit(0)
    each = range(len(months))
    by_value = counts.where(known).groupBy("field", "part", "number", "text").agg(
        *[F.sum(F.when(F.col("month") <= F.lit(m), F.col("n")).otherwise(0)).alias(f"n{k}") for k, m in enumerate(months)]
    )
    field = Window.partitionBy("field")
    earlier = field.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_value.groupBy("field", "part").agg(*[F.sum(f"n{k}").alias(f"p{k}") for k in each]).select(
        "field", "part",
        *[F.coalesce(F.sum(f"p{k}").over(earlier), F.lit(0)).alias(f"before{k}") for k in each],
        *[F.sum(f"p{k}").over(field).alias(f"total{k}") for k in each],
    )
    ordered = Window.partitionBy("field", "part").orderBy("number")
    total, own = [F.col(f"total{k}") for k in each], [F.col(f"n{k}") for k in each]

    numbers = by_value.where("number is not null").select("field", "part", *[F.sum(f"n{k}").over(ordered).alias(f"n{k}") for k in each])
    upto = [F.col(f"n{k}") + F.col(f"before{k}") for k in each]
    farthest = numbers.join(parts, ["field", "part"]).groupBy("field").agg(*[F.max(_difference(upto, total, k)).alias(f"s{k}") for k in each[1:]])
    texts = by_value.where("text is not null").join(parts, ["field", "part"])
    moved = texts.groupBy("field").agg(*[(F.sum(_difference(own, total, k)) / 2).alias(f"s{k}") for k in each[1:]])

    rows = F.array(*[F.struct(F.lit(months[k]).alias("month"), F.col(f"s{k}").alias("shift")) for k in each[1:]])
    shifts = farthest.unionByName(moved).select("field", F.inline(rows))
    return nulls.where(F.col("month") > F.lit(months[0])).join(shifts, ["month", "field"], "left").select("month", "field", "null_share", "shift")
