"""Analyst triage: the alert queue, evidence lines and saved decisions.

Decisions are an append-only log. A decision's status is its disposition
trimmed and upper-cased; decisions without a valid status are ignored. The
latest valid decision of a transaction, by ``decision_seq``, is its status.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.config import ARCHETYPES, DISPOSITION_STATUSES
from fraudlens.functions.numeric import round_half_away
from fraudlens.functions.timecols import epoch_micros
from fraudlens.plans.workspace import stored

QUEUE_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_name",
    "merchant_category", "city", "country", "risk_score", "risk_tier",
    "primary_fraud_attribution", "ground_speed_mph", "txn_count_60s", "z_score",
    "detection_accuracy",
]

TYPE_FLAGS = {
    "travel": "flag_impossible_travel",
    "velocity": "flag_velocity_spike",
    "drift": "flag_behavioral_drift",
}

STATUS = "transaction_id string, decision_seq bigint, disposition string, decided_at timestamp_ntz, analyst_id string"

SORTS = ("risk_score", "amount", "transaction_timestamp")


def triage_queue(alerts: DataFrame, tier: str | None = "CRITICAL", fraud_type: str | None = None,
                 sort: str = "risk_score", k: int = 100) -> DataFrame:
    """The first k alerts of a tier and fraud type, by score, amount or time.

    ``tier`` None (or "all") keeps every tier. ``fraud_type`` travel, velocity
    or drift keeps alerts whose flag is set, so MULTI alerts are included.
    Amount and z are shown at 2 places and speed at 0; the amount sort uses
    the shown value. Ties break on transaction_id.
    """
    if sort not in SORTS:
        raise ValueError(f"sort must be one of {SORTS}")
    q = alerts
    if tier not in (None, "all"):
        q = q.filter(F.col("risk_tier") == tier)
    if fraud_type not in (None, "all"):
        if fraud_type not in TYPE_FLAGS:
            raise ValueError(f"fraud_type must be one of {sorted(TYPE_FLAGS)}")
        q = q.filter(F.col(TYPE_FLAGS[fraud_type]))
    shown = q.select(
        *[
            round_half_away("amount", 2).alias("amount") if c == "amount"
            else round_half_away("z_score", 2).alias("z_score") if c == "z_score"
            else round_half_away("ground_speed_mph", 0).alias("ground_speed_mph") if c == "ground_speed_mph"
            else F.col(c)
            for c in QUEUE_COLUMNS
        ]
    )
    return shown.orderBy(F.desc_nulls_last(sort), F.asc("transaction_id")).limit(k)


def evidence_line() -> F.Column:
    """Readable evidence from speed, burst count and z; NULL when none applies."""
    sep = " · "
    speed, burst, z = F.col("ground_speed_mph"), F.col("txn_count_60s"), F.col("z_score")
    parts = [
        F.when(speed.isNotNull() & (speed != 0), F.concat(F.lit("Ground Speed: "), F.format_number(speed, 0), F.lit(" mph"))),
        F.when(burst.isNotNull() & (burst != 0), F.concat(F.lit("Burst: "), burst.cast("string"), F.lit(" txns/60s"))),
        F.when(z.isNotNull() & (z != 0), F.concat(F.lit("Z-Score: "), F.format_string("%.2f", z), F.lit("σ"))),
    ]
    line = F.concat_ws(sep, *parts)
    return F.when(line != "", line)


def alert_evidence(queue: DataFrame) -> DataFrame:
    """One evidence line per queued alert."""
    return queue.select("transaction_id", evidence_line().alias("evidence"))


def valid_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions with a normalized, valid status."""
    status = F.upper(F.trim(F.col("disposition")))
    return (
        decisions.withColumn("disposition", status)
        .filter(F.col("disposition").isin(*DISPOSITION_STATUSES))
    )


def latest_status(decisions: DataFrame) -> DataFrame:
    """Each transaction's latest valid decision: id, seq, status, time and analyst.

    A map-side combined aggregate: a transaction decided many times moves at
    most one row per task into the shuffle.
    """
    fields = ["decision_seq", "disposition", "decided_at", "analyst_id"]
    return (
        valid_decisions(decisions)
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*fields)).alias("d"))
        .select("transaction_id", *[F.col("d." + c).alias(c) for c in fields])
    )


def apply_dispositions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each queued alert's latest status (NEW when none) and its decision time.

    The queue is a top-k list, so its ids are broadcast to prune the decision
    log before the aggregate; the log itself is never broadcast.
    """
    ids = queue.select("transaction_id")
    relevant = decisions.join(F.broadcast(ids), "transaction_id", "left_semi")
    latest = latest_status(relevant)
    return queue.select("transaction_id").join(latest, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce(F.col("disposition"), F.lit("NEW")).alias("disposition"),
        "decided_at",
    )


def triage_progress(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Queue size and reviewed / confirmed / false-positive counts over all decisions."""
    in_queue = queue.agg(F.count(F.lit(1))).scalar()
    latest = latest_status(decisions)
    return latest.agg(
        F.count_if(F.col("disposition") != "NEW").alias("reviewed"),
        F.count_if(F.col("disposition") == "CONFIRMED_FRAUD").alias("confirmed"),
        F.count_if(F.col("disposition") == "FALSE_POSITIVE").alias("false_positives"),
    ).select(in_queue.alias("alerts_in_queue"), "reviewed", "confirmed", "false_positives")


def disposition_counts(decisions: DataFrame) -> DataFrame:
    """Transactions per latest status."""
    return latest_status(decisions).groupBy("disposition").agg(F.count(F.lit(1)).alias("transaction_count"))


def triage_worklist(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """The queue with its evidence line and current status, as one table."""
    status = apply_dispositions(queue, decisions).select("transaction_id", "disposition")
    return (
        queue.withColumn("evidence", evidence_line())
        .join(status, "transaction_id", "left")
        .select(*QUEUE_COLUMNS, "evidence", "disposition")
        .orderBy(F.desc_nulls_last("risk_score"), F.asc("transaction_id"))
    )


def merge_decisions(spark: SparkSession, batch: DataFrame, path: str, buckets: int = 16) -> None:
    """Upsert a batch of decisions into the stored status table at ``path``.

    The table is keyed by transaction_id and partitioned by a hash of it; only partitions
    that the batch touches are read and rewritten. A batch merged again changes nothing.
    """
    bucket = lambda rows: rows.withColumn("bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int"))
    fresh = stored(bucket(latest_status(batch)), "status_batch")
    touched = [r[0] for r in fresh.select("bucket").distinct().collect()]  # no more than buckets
    if touched:
        current = recorded_status(spark, path, touched)
        # Written aside first: the partitions to be replaced are read here.
        merged = stored(bucket(merge_status(current, fresh)), "status_merged")
        merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def recorded_status(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The stored status table, or some partitions of it; None before the first batch."""
    try:
        rows = spark.read.schema(f"{STATUS}, bucket int").parquet(path)
    except AnalysisException:
        return None
    return (rows if buckets is None else rows.where(F.col("bucket").isin(buckets))).drop("bucket")


def merge_status(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of decisions into a status table keyed by transaction_id.

    A stored row is replaced only by a valid decision with a higher
    ``decision_seq``. Taking the maximum is associative, commutative and
    idempotent, so any batch order, grouping or replay gives the same table.
    """
    fresh = latest_status(batch)
    cols = ["transaction_id", "decision_seq", "disposition", "decided_at", "analyst_id"]
    both = fresh.select(*cols) if stored is None else stored.select(*cols).unionByName(fresh.select(*cols))
    return latest_status(both)


def _with_status(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """``rows`` with each transaction's latest status, NEW when none."""
    latest = latest_status(decisions).select("transaction_id", F.col("disposition").alias("status"))
    return rows.join(latest, "transaction_id", "left").withColumn("status", F.coalesce("status", F.lit("NEW")))


def alert_incidents(alerts: DataFrame, decisions: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Each card's alerts grouped into incidents: at most the gap lies from one alert to the next.

    Alerts are grouped per card and day first. Only one row per card and day is then needed
    to see which incidents go on past midnight, so a busy card's alerts spread over tasks.
    """
    gap = gap_minutes * 60_000_000
    count = lambda flag: F.count_if(F.col(flag))
    micros = epoch_micros("transaction_timestamp")
    rows = _with_status(alerts, decisions).withColumns({"day": F.to_date("transaction_timestamp"), "us": micros})
    in_day = Window.partitionBy("user_id", "day").orderBy("us")
    rows = rows.withColumn("starts", F.coalesce((F.col("us") - F.lag("us").over(in_day) > gap).cast("long"), F.lit(0)))
    parts = stored(
        rows.withColumn("part", F.sum("starts").over(in_day))
        .groupBy("user_id", "day", "part")
        .agg(
            F.min("transaction_timestamp").alias("incident_start"),
            F.max("transaction_timestamp").alias("incident_end"),
            F.count("*").alias("alert_count"),
            F.sum("amount").alias("total_amount"),
            count("flag_impossible_travel").alias("travel_alerts"),
            count("flag_velocity_spike").alias("velocity_alerts"),
            count("flag_behavioral_drift").alias("drift_alerts"),
            F.max(F.struct("risk_score", "risk_tier")).alias("worst"),
            F.count_if(F.col("status") != "NEW").alias("reviewed_alerts"),
        ),
        "incident_parts",
    )
    days = parts.groupBy("user_id", "day").agg(
        F.min(epoch_micros("incident_start")).alias("first"), F.max(epoch_micros("incident_end")).alias("last"), F.max("part").alias("more")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    apart = F.coalesce((F.col("first") - F.lag("last").over(by_day) > gap).cast("long"), F.lit(0))
    days = days.withColumn("new", apart + F.coalesce(F.lag("more").over(by_day), F.lit(0)))
    days = days.select(F.col("user_id").alias("card"), F.col("day").alias("card_day"), F.sum("new").over(by_day).alias("earlier"))
    sums = ["alert_count", "total_amount", "travel_alerts", "velocity_alerts", "drift_alerts"]
    return (
        parts.join(days, F.col("user_id").eqNullSafe(F.col("card")) & (F.col("day") == F.col("card_day")))
        .groupBy("user_id", (F.col("earlier") + F.col("part")).alias("incident"))
        .agg(
            F.min("incident_start").alias("incident_start"),
            F.max("incident_end").alias("incident_end"),
            *[F.sum(c).alias(c) for c in sums],
            F.max("worst").alias("worst"),
            F.sum("reviewed_alerts").alias("reviewed_alerts"),
        )
        .select("user_id", "incident_start", "incident_end", *sums, F.col("worst.risk_score").alias("max_risk_score"), "worst.risk_tier", "reviewed_alerts")
    )


def analyst_feedback_report(scores: DataFrame, decisions: DataFrame) -> DataFrame:
    """Confirmed, rejected and open alerts per detector by the analysts' latest decisions.

    The row OVERALL also counts confirmed frauds that no detector flagged.
    """
    status = F.col("status")
    kinds = [("OVERALL", "detected_fraud"), *((name, flag) for name, _, flag in ARCHETYPES)]
    counts = [F.count_if(~F.col("detected_fraud") & (status == "CONFIRMED_FRAUD")).alias("missed")]
    for name, flag in kinds:
        counts += [
            F.count_if(F.col(flag)).alias(f"{name}_alerts"),
            F.count_if(F.col(flag) & (status == "CONFIRMED_FRAUD")).alias(f"{name}_confirmed"),
            F.count_if(F.col(flag) & (status == "FALSE_POSITIVE")).alias(f"{name}_rejected"),
        ]
    rows = []
    for name, _ in kinds:
        alerts, confirmed, rejected = (F.col(f"{name}_{c}") for c in ("alerts", "confirmed", "rejected"))
        rows.append(F.struct(
            F.lit(name).alias("archetype"), alerts.alias("alerts"), confirmed.alias("confirmed"), rejected.alias("rejected"),
            (alerts - confirmed - rejected).alias("open_alerts"),
            F.try_divide(confirmed, confirmed + rejected).alias("precision_score"),
            (F.col("missed") if name == "OVERALL" else F.lit(None).cast("bigint")).alias("missed_frauds"),
        ))
    return _with_status(scores, decisions).agg(*counts).select(F.inline(F.array(*rows)))
