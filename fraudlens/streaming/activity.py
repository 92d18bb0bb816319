"""Hourly spend of every card, kept current from a stream of payments.

Spark's own stream state holds the payments of the hours that can still change. A payment
counts if it arrives within 24 hours. The watermark therefore follows the clock of
arrival, not the payments' own times: hours are forgotten, a day of them at a time, once
everything that arrives is too late for them, and a payment dated far ahead makes no other one late.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fraudlens import schemas
from fraudlens.functions.timecols import epoch_micros
from fraudlens.sources.staging import REQUIRED

HOUR_US = 3_600_000_000
OPEN_HOURS = 24
#: A day of all cards is kept in so many parts. Each part is one call of Python for a
#: micro-batch, so their number follows the days, not the cards or payments.
PARTS = 16
KEY = ["day", "part"]
SPEND = "user_id string, hour bigint, part int, payments bigint, total_amount double, largest_amount double"
SEEN = "cards array<string>, hours array<bigint>, ids array<string>, arrived array<bigint>, amounts array<double>"


def _spend(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new deliveries into one part of a day and return the hours that they belong to.

    Of several deliveries of a payment the first counts, or none if that one is incomplete.
    """
    if state.hasTimedOut:
        state.remove()
        return
    seen = {(c, h, i): (t, a) for c, h, i, t, a in zip(*state.get)} if state.exists else {}
    spent: dict[tuple, list[float]] = {}
    for batch in batches:
        for *payment, t, complete, amount in zip(*(batch[c].tolist() for c in ("user_id", "hour", "transaction_id", "arrived", "complete", "amount"))):
            payment = tuple(payment)
            spent[payment[:2]] = []
            if payment not in seen or t < seen[payment][0]:
                seen[payment] = (t, amount if complete else None)
    state.update((*map(list, zip(*seen)), *map(list, zip(*seen.values()))))
    state.setTimeoutTimestamp((int(key[0]) * 24 + 24 + OPEN_HOURS) * HOUR_US // 1000 + 1)
    for payment, (_, amount) in seen.items():
        if amount is not None and payment[:2] in spent:
            spent[payment[:2]].append(amount)
    rows = [(*hour, key[1], len(a), float(sum(a)), max(a, default=float("nan"))) for hour, a in spent.items()]
    yield pd.DataFrame(rows, columns=["user_id", "hour", "part", "payments", "total_amount", "largest_amount"])


def start_activity_streams(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
                           available_now: bool = True, disorder: str = "1 hour") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the streams of hourly spend and of late rows over payment files in ``source_dir``.

    Files come in order of arrival; ``disorder`` is how far a row may arrive before the
    latest one of earlier files. Rows that arrive over 24 hours after their payment change
    no hour and go to the late table as delivered, copies included. After a restart
    with the same folders both go on where they stopped.
    """
    payments = spark.readStream.schema(schemas.RAW_PAYMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    late = epoch_micros("ingested_at") - epoch_micros("timestamp") > OPEN_HOURS * HOUR_US
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    spend = (
        payments.where(~late)
        .select(
            "user_id",
            F.floor(epoch_micros("timestamp") / HOUR_US).alias("hour"),
            F.floor(epoch_micros("timestamp") / (24 * HOUR_US)).alias("day"),
            F.pmod(F.xxhash64("transaction_id"), F.lit(PARTS)).cast("int").alias("part"),
            "transaction_id", "amount", complete.alias("complete"),
            epoch_micros("ingested_at").alias("arrived"),
            F.timestamp_micros(epoch_micros("ingested_at")).alias("arrival"),
        )
        .withWatermark("arrival", disorder)
        .groupBy(*KEY)
        .applyInPandasWithState(_spend, SPEND, SEEN, "update", GroupStateTimeout.EventTimeTimeout)
    )

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/spend/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    hours = spend.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{checkpoint_dir}/spend")
    rest = payments.where(late).writeStream.format("parquet").option("path", f"{state_dir}/late").option("checkpointLocation", f"{checkpoint_dir}/late")
    return hours.trigger(**trigger).start(), rest.trigger(**trigger).start()


def card_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Payments, their sum and the largest one per card and clock hour, as of the last micro-batch."""
    try:
        stored = spark.read.schema(f"{SPEND}, batch_id bigint").parquet(f"{state_dir}/spend")
    except AnalysisException:
        stored = spark.createDataFrame([], f"{SPEND}, batch_id bigint")
    latest = stored.groupBy("user_id", "hour", "part").agg(F.max_by(F.struct("payments", "total_amount", "largest_amount"), "batch_id").alias("s"))
    start = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return latest.where("s.payments > 0").groupBy("user_id", start.alias("hour_start")).agg(
        F.sum("s.payments").alias("payments"), F.sum("s.total_amount").alias("total_amount"), F.max("s.largest_amount").alias("largest_amount")
    )


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows that arrived too late to count, as delivered."""
    return spark.read.schema(schemas.RAW_PAYMENTS).parquet(f"{state_dir}/late")
