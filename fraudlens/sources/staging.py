"""Staging: one validated row per transaction.

The landing zone delivers some transactions more than once (hours or days
apart, sometimes at the same instant) and some rows without the fields the
detectors need. Staging keeps each transaction's earliest delivery, validates
it, and sends failing transactions to a quarantine output with a reason.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.operators.groups import split_by_key
from fraudlens.plans.workspace import stored

REQUIRED = ("amount", "latitude", "longitude")


@dataclass(frozen=True)
class StagedPayments:
    """Result of staging: the clean table and the quarantined transactions."""

    staged: DataFrame
    quarantine: DataFrame


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Each transaction_id's earliest-ingested delivery, with the columns that ``raw`` has.

    Most transactions are delivered once. These pass as they are: only hashes of ids are
    shuffled to find the others, whose deliveries are then compared in full.

    Copies with the same id and ingestion time are identical, so the choice
    among them does not matter. The aggregate combines map-side, so a
    transaction delivered many times moves one row per task into the shuffle.
    """
    hashed = raw.withColumn("_id", F.xxhash64("transaction_id"))
    repeated = hashed.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies, once = split_by_key(hashed, repeated, "_id")

    # ingested_at leads the struct so that min() picks the earliest delivery.
    ordered = ["ingested_at"] + [c for c in raw.columns if c not in ("transaction_id", "ingested_at")]
    first = (
        copies.groupBy("transaction_id")
        .agg(F.min(F.struct(*ordered)).alias("r"))
        .select("transaction_id", *[F.col("r." + c).alias(c) for c in ordered])
    )
    return once.select(*raw.columns).unionByName(first)


def _failure_reason() -> F.Column:
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]
    reason = F.concat_ws(",", *parts)
    return F.when(reason != "", F.concat(F.lit("null "), reason))


def delivered_columns(raw: DataFrame, staged_columns: Iterable[str]) -> DataFrame:
    """``raw`` with only what staging and ``staged_columns`` need."""
    wanted = {"transaction_id", "ingested_at", *REQUIRED, *staged_columns}
    wanted |= {"timestamp"} if "transaction_timestamp" in wanted else set()
    return raw.select(*[c for c in raw.columns if c in wanted])


def stage_payments(raw: DataFrame, materialize: bool = False) -> StagedPayments:
    """Stage raw payments: dedupe by transaction, validate, quarantine failures.

    Staged columns keep their values unchanged; only ``timestamp`` is renamed
    ``transaction_timestamp`` and ``ingested_at`` is dropped. Negative amounts
    and (0, 0) positions pass validation; they are data, not format errors.
    With ``materialize`` the deduplicated deliveries are stored once, so
    a run that writes the quarantine and then reads the staged rows several
    times dedupes only once.
    """
    first = first_deliveries(raw).withColumn("_reason", _failure_reason())
    if materialize:
        first = stored(first, "first_deliveries")
    staged = first.filter(F.col("_reason").isNull()).select(
        *[
            F.col("timestamp").alias("transaction_timestamp") if c == "timestamp" else F.col(c)
            for c in raw.columns
            if c != "ingested_at"
        ]
    )
    quarantine = first.filter(F.col("_reason").isNotNull()).select(
        "transaction_id", "ingested_at", F.col("_reason").alias("reason")
    )
    return StagedPayments(staged=staged, quarantine=quarantine)


def stage_cardholders(raw: DataFrame) -> DataFrame:
    """Staged card holder profiles: the seven columns as declared, values unchanged."""
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CARDHOLDERS.fields])
