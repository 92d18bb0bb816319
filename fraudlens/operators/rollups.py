"""Distinct cards per month, country and category from stored daily summaries.

Distinct counts of days can't be added up, but sketches of them can be merged. Each day is
summarised once, from its own payments; reports read the summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketches have 2^17 registers: a standard error of 0.3%, and exact counts while few.
REGISTERS_LOG2 = 17
LEVELS = ("month", "country", "merchant_category")


def store_daily_cards(staged: DataFrame, path: str) -> None:
    """Summarise the days that ``staged`` holds and store them, replacing earlier summaries of these days.

    ``staged`` must hold all payments of its days. Other days aren't read or changed.
    """
    day = F.to_date("transaction_timestamp").alias("day")
    daily = staged.groupBy(day, "country", "merchant_category").agg(
        F.count("*").alias("payments"), F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("cards")
    )
    days = daily.repartitionByRange("day", "country", "merchant_category")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_cards_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Payments and distinct cards from the stored summaries, at four levels.

    Level 3 has a row per month, country and category, level 2 per month and country, level 1
    per month, and level 0 one for everything. A null country or category is a group of its
    own. Merging in another order changes no count beyond the sketches' error.
    """
    daily = spark.read.parquet(path).withColumn("month", F.trunc("day", "month"))
    missing = F.grouping_id()
    merged = daily.rollup(*LEVELS).agg(
        missing.alias("missing"), F.sum("payments").alias("payments"), F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("distinct_cards")
    )
    level = F.when(F.col("missing") == 0, 3).when(F.col("missing") == 1, 2).when(F.col("missing") == 3, 1).otherwise(0)
    return merged.where("payments is not null").select(level.alias("level"), *LEVELS, "payments", "distinct_cards")
