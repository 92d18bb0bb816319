"""Plant labelled anomalies in an existing payment log.

Evaluating detectors needs labelled fraud; real logs have few labels. These
operators add labelled impossible-travel pairs, bursts of small payments and
unusually large payments to a staged log. Selection and values come from
arithmetic on the transaction id (its last 8 hex digits), never from random
numbers, so a rerun plants exactly the same rows. Every original row is kept
unchanged; the planted rows are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import round_half_away
from fraudlens.schemas import STAGED_COLUMNS


def id_number() -> F.Column:
    """The last 8 characters of transaction_id read as hex; NULL unless they are hex digits."""
    tail = F.lower(F.substring(F.col("transaction_id"), -8, 8))
    is_hex = F.col("transaction_id").rlike("[0-9a-fA-F]{8}$")
    return F.when(is_hex, F.conv(tail, 16, 10).cast("bigint"))


def _planted(df: DataFrame, fraud_type: str) -> DataFrame:
    return df.withColumn("is_fraud", F.lit(True)).withColumn("fraud_type", F.lit(fraud_type)).select(*STAGED_COLUMNS)


def planted_travel(staged: DataFrame, city_pairs: DataFrame, cities: DataFrame, every: int = 97) -> DataFrame:
    """New rows only: two legs in a distant city pair, 2 to 10 minutes apart."""
    sel = staged.withColumn("_n", id_number()).filter(F.col("_n") % every == 0)
    sel = sel.withColumn("pair_id", (F.lit(1) + F.col("_n") % 12).cast("int"))
    legs = sel.join(city_pairs, "pair_id").select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("-t1").alias("suffix"), F.col("origin_city").alias("leg_city"), F.lit(0).alias("minutes")),
                F.struct(F.lit("-t2").alias("suffix"), F.col("dest_city").alias("leg_city"),
                         (F.lit(2) + F.col("_n") % 9).cast("int").alias("minutes")),
            )
        ).alias("leg"),
    )
    places = cities.select(
        F.col("city").alias("leg_city"), F.col("country").alias("_country"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    )
    rows = legs.join(places, F.col("leg.leg_city") == places["leg_city"]).select(
        F.concat(F.col("transaction_id"), F.col("leg.suffix")).alias("transaction_id"),
        "user_id",
        (F.col("transaction_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("leg.minutes"))).alias("transaction_timestamp"),
        (F.lit(10) + F.col("_n") % 1991).cast("double").alias("amount"),
        "merchant_name", "merchant_category",
        places["leg_city"].alias("city"), F.col("_country").alias("country"),
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
    )
    return _planted(rows, "impossible_travel")


def planted_bursts(staged: DataFrame, every: int = 211) -> DataFrame:
    """New rows only: 10 to 20 payments of 0.01 to 2.00 an hour after the selected one."""
    sel = staged.withColumn("_n", id_number()).filter(F.col("_n") % every == 1)
    sel = sel.withColumn("_c", (F.lit(10) + F.col("_n") % 11).cast("int"))
    burst = sel.select("*", F.explode(F.sequence(F.lit(0), F.col("_c") - 1)).alias("_i"))
    seconds = F.lit(3600) + F.lit(2) * F.greatest(F.col("_i"), F.lit(1))
    rows = burst.select(
        F.concat(F.col("transaction_id"), F.lit("-b"), F.lpad(F.col("_i").cast("string"), 2, "0")).alias("transaction_id"),
        "user_id",
        (F.col("transaction_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).alias("transaction_timestamp"),
        ((F.lit(1) + (F.col("_n") + F.lit(37) * F.col("_i")) % 200).cast("double") / 100).alias("amount"),
        "merchant_name", "merchant_category", "city", "country", "latitude", "longitude",
    )
    return _planted(rows, "velocity_spike")


def planted_drift(staged: DataFrame, cardholders: DataFrame, every: int = 89) -> DataFrame:
    """New rows only: one payment 30 minutes later at max(500, mean + k * deviation)."""
    sel = staged.withColumn("_n", id_number()).filter(F.col("_n") % every == 2)
    spend = cardholders.filter(F.col("avg_amount").isNotNull() & F.col("std_amount").isNotNull()).select(
        "user_id", "avg_amount", "std_amount"
    )
    k = F.lit(3.5) + F.lit(0.5) * (F.col("_n") % 10)
    rows = sel.join(spend, "user_id").select(
        F.concat(F.col("transaction_id"), F.lit("-d")).alias("transaction_id"),
        "user_id",
        (F.col("transaction_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(30))).alias("transaction_timestamp"),
        round_half_away(F.greatest(F.lit(500.0), F.col("avg_amount") + k * F.col("std_amount")), 2).alias("amount"),
        "merchant_name", "merchant_category", "city", "country", "latitude", "longitude",
    )
    return _planted(rows, "behavioral_drift")


def inject_travel(staged: DataFrame, city_pairs: DataFrame, cities: DataFrame, every: int = 97) -> DataFrame:
    """The log plus labelled impossible-travel pairs."""
    return staged.select(*STAGED_COLUMNS).unionByName(planted_travel(staged, city_pairs, cities, every))


def inject_bursts(staged: DataFrame, every: int = 211) -> DataFrame:
    """The log plus labelled bursts of small payments."""
    return staged.select(*STAGED_COLUMNS).unionByName(planted_bursts(staged, every))


def inject_drift(staged: DataFrame, cardholders: DataFrame, every: int = 89) -> DataFrame:
    """The log plus labelled unusually large payments."""
    return staged.select(*STAGED_COLUMNS).unionByName(planted_drift(staged, cardholders, every))


def inject_all(staged: DataFrame, cardholders: DataFrame, city_pairs: DataFrame, cities: DataFrame) -> DataFrame:
    """The log plus all three kinds of planted rows, each planted from the original log."""
    return (
        staged.select(*STAGED_COLUMNS)
        .unionByName(planted_travel(staged, city_pairs, cities))
        .unionByName(planted_bursts(staged))
        .unionByName(planted_drift(staged, cardholders))
    )
