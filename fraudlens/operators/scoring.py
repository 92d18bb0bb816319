"""Risk scores, attribution and per-card risk profiles.

A payment's score is a weighted sum of its three detector flags, capped at
100, with a tier read from the uncapped sum. Alerts are the detected payments,
each named by its primary cause and checked against its label. Card profiles
roll the scores up per card holder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.functions.numeric import round_half_away
from fraudlens.functions.tiers import risk_tier

FLAGS = ("flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift")

_TRAVEL_EVIDENCE = ("ground_speed_mph", "distance_miles", "time_gap_hours", "prev_city")
_VELOCITY_EVIDENCE = ("txn_count_60s", "amount_sum_60s")
_DRIFT_EVIDENCE = ("z_score", "rolling_avg_30d", "rolling_std_30d")


def signals_from_detectors(detected: DataFrame) -> DataFrame:
    """The signal row of every payment from the fused detector output (no joins)."""
    return detected.select(
        *[
            F.col("is_fraud").alias("labeled_fraud") if c == "labeled_fraud"
            else F.col("fraud_type").alias("labeled_fraud_type") if c == "labeled_fraud_type"
            else F.col(c)
            for c in schemas.SIGNAL_COLUMNS
        ]
    )


def combine_signals(staged: DataFrame, travel: DataFrame, velocity: DataFrame, drift: DataFrame) -> DataFrame:
    """Join staged payments to stored detector tables on ``transaction_id``.

    A payment missing from a detector table gets that flag false and that
    table's evidence NULL. Used when the detector tables were stored
    separately (for example by incremental runs); a full run derives the same
    rows from one detector pass without joins.
    """
    t = travel.select("transaction_id", "flag_impossible_travel", *_TRAVEL_EVIDENCE)
    v = velocity.select("transaction_id", "flag_velocity_spike", *_VELOCITY_EVIDENCE)
    d = drift.select("transaction_id", "flag_behavioral_drift", *_DRIFT_EVIDENCE)
    joined = staged.join(t, "transaction_id", "left").join(v, "transaction_id", "left").join(d, "transaction_id", "left")
    return joined.select(
        *[
            F.col("is_fraud").alias("labeled_fraud") if c == "labeled_fraud"
            else F.col("fraud_type").alias("labeled_fraud_type") if c == "labeled_fraud_type"
            else F.coalesce(F.col(c), F.lit(False)).alias(c) if c in FLAGS
            else F.col(c)
            for c in schemas.SIGNAL_COLUMNS
        ]
    )


def _flag_int(c: str) -> F.Column:
    return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0))


def score_columns(signals: DataFrame, weights=(40, 35, 25), cutoffs=(60, 35, 25)) -> DataFrame:
    """Add ``risk_score`` (capped at 100), ``risk_tier`` (uncapped sum) and ``detected_fraud``."""
    wt, wv, wd = weights
    raw = (
        _flag_int("flag_impossible_travel") * F.lit(wt)
        + _flag_int("flag_velocity_spike") * F.lit(wv)
        + _flag_int("flag_behavioral_drift") * F.lit(wd)
    )
    return (
        signals.withColumn("_raw_score", raw)
        .withColumn("risk_score", F.least(F.lit(100), F.col("_raw_score")).cast("int"))
        .withColumn("risk_tier", risk_tier(F.col("_raw_score"), cutoffs))
        .withColumn("detected_fraud", F.col("flag_impossible_travel") | F.col("flag_velocity_spike") | F.col("flag_behavioral_drift"))
        .drop("_raw_score")
    )


def risk_tiers(df: DataFrame, score_col: str = "risk_score", cutoffs=(60, 35, 25)) -> DataFrame:
    """Add ``risk_tier`` from a score column by the three cutoffs."""
    return df.withColumn("risk_tier", risk_tier(F.col(score_col), cutoffs))


def detected_fraud(df: DataFrame) -> DataFrame:
    """Add ``detected_fraud``: any detector flag set, whatever the weights."""
    return df.withColumn("detected_fraud", F.col(FLAGS[0]) | F.col(FLAGS[1]) | F.col(FLAGS[2]))


def with_detection_accuracy(alerts: DataFrame) -> DataFrame:
    """Add ``detection_accuracy``: the label outcome of each alert."""
    return alerts.withColumn("detection_accuracy", detection_accuracy())


def risk_scores(signals: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score every payment 0-100 with tier and detection flag, keeping the evidence."""
    return score_columns(signals, config.weights, config.cutoffs).select(*schemas.SCORE_COLUMNS)


def weighted_risk_scores(signals: DataFrame, weights, cutoffs) -> DataFrame:
    """Score with caller-chosen weights and cutoffs: id, flags, score, tier, detected."""
    return score_columns(signals, weights, cutoffs).select(
        "transaction_id", *FLAGS, "risk_score", "risk_tier", "detected_fraud"
    )


def primary_attribution() -> F.Column:
    """Name of an alert's primary cause; the first matching rule wins."""
    t, v, d = (F.col(c) for c in FLAGS)
    return (
        F.when(t & v, F.lit("MULTI: Travel + Velocity"))
        .when(t & d, F.lit("MULTI: Travel + Drift"))
        .when(v & d, F.lit("MULTI: Velocity + Drift"))
        .when(t, F.lit("Impossible Travel"))
        .when(v, F.lit("Velocity Spike"))
        .when(d, F.lit("Behavioral Drift"))
    )


def detection_accuracy() -> F.Column:
    """TRUE_POSITIVE, FALSE_POSITIVE, or UNKNOWN for an unlabelled payment."""
    return (
        F.when(F.col("labeled_fraud"), F.lit("TRUE_POSITIVE"))
        .when(~F.col("labeled_fraud"), F.lit("FALSE_POSITIVE"))
        .otherwise(F.lit("UNKNOWN"))
    )


def fraud_attribution(scores: DataFrame) -> DataFrame:
    """Detected payments with their primary cause and label outcome."""
    return (
        scores.filter(F.col("detected_fraud"))
        .withColumn("primary_fraud_attribution", primary_attribution())
        .withColumn("detection_accuracy", detection_accuracy())
        .select(*schemas.ATTRIBUTION_COLUMNS)
    )


def user_risk_profiles(scores: DataFrame, cardholders: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One risk profile per card holder with at least one scored payment.

    The aggregation combines map-side, so a card with a very large share of
    the payments contributes one partial row per task to the shuffle.
    """
    per_user = scores.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_spend"),
        F.count_if(F.col("flag_impossible_travel")).alias("impossible_travel_count"),
        F.count_if(F.col("flag_velocity_spike")).alias("velocity_spike_count"),
        F.count_if(F.col("flag_behavioral_drift")).alias("behavioral_drift_count"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.count_if(F.col("detected_fraud")).alias("_detected"),
    )
    homes = cardholders.select("user_id", "home_city", "home_country")
    return (
        per_user.join(homes, "user_id", "left")
        .withColumn("total_flags", F.col("impossible_travel_count") + F.col("velocity_spike_count") + F.col("behavioral_drift_count"))
        .withColumn("fraud_rate_pct", round_half_away(F.lit(100.0) * F.col("_detected") / F.col("total_transactions"), 2))
        .withColumn("user_risk_tier", risk_tier(F.col("max_risk_score"), config.cutoffs))
        .select(*schemas.USER_PROFILE_COLUMNS)
    )
