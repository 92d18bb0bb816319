"""Reports over scores, alerts and card profiles.

These are the numbers behind an analyst dashboard and an end-of-run summary.
Every report is one aggregate or one top-k: aggregates combine map-side, and
top-k lists use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of at most k rows per task. Every top-k ends its
sort with a unique key, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import TIERS
from fraudlens.functions.geo import haversine_miles
from fraudlens.functions.numeric import round_half_away
from fraudlens.functions.timecols import minute_start, month_start


def _tier_rank(c: str) -> F.Column:
    rank = F.lit(len(TIERS))
    for i, t in reversed(list(enumerate(TIERS))):
        rank = F.when(F.col(c) == t, F.lit(i)).otherwise(rank)
    return rank


def overview_kpis(scores: DataFrame) -> DataFrame:
    """Total, detected, CRITICAL and HIGH counts; mean score of detected payments."""
    return scores.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("detected_fraud")).alias("flagged"),
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical_alerts"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("high_risk"),
        round_half_away(F.avg(F.when(F.col("detected_fraud"), F.col("risk_score"))), 2).alias("avg_flagged_score"),
    )


def run_summary(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """One-row end-of-run summary: tiers, flags, cards at risk, detected share."""
    at_risk = profiles.agg(F.count_if(F.col("user_risk_tier").isin("CRITICAL", "HIGH"))).scalar()
    counts = scores.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("detected_fraud")).alias("flagged"),
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("critical_alerts"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("high_risk"),
        F.count_if(F.col("flag_impossible_travel")).alias("travel_flags"),
        F.count_if(F.col("flag_velocity_spike")).alias("velocity_flags"),
        F.count_if(F.col("flag_behavioral_drift")).alias("drift_flags"),
    )
    rate = F.when(
        F.col("total_transactions") > 0,
        round_half_away(F.lit(100.0) * F.col("flagged") / F.col("total_transactions"), 2),
    )
    return counts.select("*", at_risk.cast("bigint").alias("users_at_risk"), rate.alias("detection_rate_pct"))


def alerts_by_attribution(alerts: DataFrame) -> DataFrame:
    """Alerts per primary attribution, largest first."""
    return (
        alerts.groupBy("primary_fraud_attribution")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.desc("alert_count"), F.asc("primary_fraud_attribution"))
    )


def alerts_by_tier(scores: DataFrame) -> DataFrame:
    """Detected payments per tier, in severity order."""
    return (
        scores.filter(F.col("detected_fraud"))
        .groupBy("risk_tier")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(_tier_rank("risk_tier"))
    )


def monthly_alert_timeline(alerts: DataFrame) -> DataFrame:
    """Alerts per calendar month (zone-free) and attribution."""
    return (
        alerts.groupBy(month_start("transaction_timestamp").alias("month"), F.col("primary_fraud_attribution").alias("archetype"))
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy("month", "archetype")
    )


def accuracy_breakdown(alerts: DataFrame) -> DataFrame:
    """Alerts per label outcome."""
    return alerts.groupBy("detection_accuracy").agg(F.count(F.lit(1)).alias("alert_count")).orderBy(F.desc("alert_count"), "detection_accuracy")


def top_alert_cities(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k (city, country) groups with the most alerts and their mean score."""
    return (
        alerts.groupBy("city", "country")
        .agg(F.count(F.lit(1)).alias("fraud_count"), round_half_away(F.avg("risk_score"), 1).alias("avg_risk"))
        .orderBy(F.desc("fraud_count"), F.asc_nulls_last("city"), F.asc_nulls_last("country"))
        .limit(k)
    )


def travel_stats(alerts: DataFrame) -> DataFrame:
    """Count, mean and top ground speed and mean distance of travel alerts."""
    t = alerts.filter(F.col("flag_impossible_travel"))
    return t.agg(
        F.count(F.lit(1)).alias("total_flags"),
        round_half_away(F.avg("ground_speed_mph"), 0).alias("avg_speed"),
        round_half_away(F.max("ground_speed_mph"), 0).alias("max_speed"),
        round_half_away(F.avg("distance_miles"), 0).alias("avg_distance"),
    )


def top_travel_alerts(alerts: DataFrame, k: int = 500) -> DataFrame:
    """The k fastest travel alerts, speed 0 places, distance and gap in minutes 1 place."""
    return (
        alerts.filter(F.col("flag_impossible_travel"))
        .select(
            "transaction_id", "user_id", "transaction_timestamp", "amount", "city", "prev_city",
            round_half_away("distance_miles", 1).alias("distance_miles"),
            round_half_away("ground_speed_mph", 0).alias("ground_speed_mph"),
            round_half_away(F.col("time_gap_hours") * 60, 1).alias("time_gap_minutes"),
            "risk_score",
        )
        .orderBy(F.desc_nulls_last("ground_speed_mph"), F.asc("transaction_id"))
        .limit(k)
    )


def travel_hotspots(alerts: DataFrame, k: int = 2000) -> DataFrame:
    """Positions of up to k travel alerts for a map, by transaction id."""
    return (
        alerts.filter(F.col("flag_impossible_travel") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("transaction_id", "latitude", "longitude", "city", "risk_score", "amount")
        .orderBy("transaction_id")
        .limit(k)
    )


def velocity_stats(alerts: DataFrame) -> DataFrame:
    """Count, mean burst size (1 place) and mean amount (2 places) of velocity alerts."""
    v = alerts.filter(F.col("flag_velocity_spike"))
    return v.agg(
        F.count(F.lit(1)).alias("total_flags"),
        round_half_away(F.avg("txn_count_60s"), 1).alias("avg_burst_size"),
        round_half_away(F.avg("amount"), 2).alias("avg_amount"),
    )


def velocity_bursts(alerts: DataFrame, k: int = 200) -> DataFrame:
    """Velocity alerts grouped by card, city and calendar minute; the k largest groups."""
    return (
        alerts.filter(F.col("flag_velocity_spike"))
        .groupBy("user_id", "city", minute_start("transaction_timestamp").alias("_minute"))
        .agg(
            F.min("transaction_timestamp").alias("burst_start"),
            F.count(F.lit(1)).alias("txn_count"),
            round_half_away(F.sum("amount"), 2).alias("total_amount"),
            round_half_away(F.avg("amount"), 2).alias("avg_amount"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .select("user_id", "burst_start", "txn_count", "total_amount", "avg_amount", "city", "max_risk_score")
        .orderBy(F.desc("txn_count"), F.asc("user_id"), F.asc("burst_start"), F.asc_nulls_last("city"))
        .limit(k)
    )


def drift_stats(alerts: DataFrame) -> DataFrame:
    """Count, mean and largest signed z of drift alerts, 2 places."""
    d = alerts.filter(F.col("flag_behavioral_drift"))
    return d.agg(
        F.count(F.lit(1)).alias("total_flags"),
        round_half_away(F.avg("z_score"), 2).alias("avg_z_score"),
        round_half_away(F.max("z_score"), 2).alias("max_z_score"),
    )


def top_drift_alerts(alerts: DataFrame, k: int = 500) -> DataFrame:
    """The k drift alerts with the highest signed z, amounts and z at 2 places."""
    return (
        alerts.filter(F.col("flag_behavioral_drift"))
        .select(
            "transaction_id", "user_id", "transaction_timestamp",
            round_half_away("amount", 2).alias("amount"),
            round_half_away("rolling_avg_30d", 2).alias("rolling_avg_30d"),
            round_half_away("z_score", 2).alias("z_score"),
            "merchant_category", "city", "risk_score",
        )
        .orderBy(F.desc_nulls_last("z_score"), F.asc("transaction_id"))
        .limit(k)
    )


def users_by_tier(profiles: DataFrame) -> DataFrame:
    """Card holders per tier; all four tiers, 0 when empty."""
    counts = profiles.agg(*[F.count_if(F.col("user_risk_tier") == t).alias(t) for t in TIERS])
    rows = F.array(*[F.struct(F.lit(t).alias("user_risk_tier"), F.col(t).alias("user_count")) for t in TIERS])
    return counts.select(F.inline(rows))


def top_risk_users(profiles: DataFrame, tier: str | None = None, k: int = 500) -> DataFrame:
    """The k riskiest card holders by top score, then flags; optionally one tier."""
    p = profiles if tier is None else profiles.filter(F.col("user_risk_tier") == tier)
    return (
        p.select(
            *[
                round_half_away("total_spend", 2).alias("total_spend") if c == "total_spend"
                else round_half_away("avg_risk_score", 1).alias("avg_risk_score") if c == "avg_risk_score"
                else F.col(c)
                for c in schemas.USER_PROFILE_COLUMNS
            ]
        )
        .orderBy(F.desc("max_risk_score"), F.desc("total_flags"), F.asc("user_id"))
        .limit(k)
    )


def flag_totals(users: DataFrame) -> DataFrame:
    """Total travel, velocity and drift flags over the given card profiles (3 rows)."""
    parts = (
        ("Impossible Travel", "impossible_travel_count"),
        ("Velocity Spike", "velocity_spike_count"),
        ("Behavioral Drift", "behavioral_drift_count"),
    )
    sums = users.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for _, c in parts])
    rows = F.array(*[F.struct(F.lit(n).alias("archetype"), F.col(c).alias("flag_count")) for n, c in parts])
    return sums.select(F.inline(rows))


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of a numeric column, every bin listed.

    With lo and hi the smallest and largest non-null value and w = (hi - lo) /
    bins, bin i covers [lo + (i-1)w, lo + iw), the last bin also holding hi.
    When lo = hi there is a single bin [lo, hi]; with no values, no rows.
    The bounds travel as scalar subqueries, so the values are never joined to
    a one-row table or gathered in one place.
    """
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo = v.select(F.min("v")).scalar()
    hi = v.select(F.max("v")).scalar()
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    width = (hi - lo) / nbins
    idx = F.when(hi > lo, F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = v.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    # The bin list is derived from the data's own bounds; empty input yields none.
    edges = v.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(1), nbins.cast("int"))).alias("bin")
    )
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_low"),
            F.when(F.col("bin") == nbins, hi).otherwise(lo + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        .orderBy("bin")
    )


def top_risk_transactions(scores: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-scoring detected payments, all score columns."""
    return scores.filter(F.col("detected_fraud")).orderBy(F.desc("risk_score"), F.asc("transaction_id")).limit(k)


def dataset_profile(staged: DataFrame) -> DataFrame:
    """Row counts by label and fraud type, fraud rate and time range of staged payments."""
    fraud = F.col("is_fraud")
    return staged.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(~fraud).alias("legitimate"),
        F.count_if(fraud.isNull()).alias("unlabelled"),
        F.count_if(fraud & (F.col("fraud_type") == "impossible_travel")).alias("impossible_travel"),
        F.count_if(fraud & (F.col("fraud_type") == "velocity_spike")).alias("velocity_spike"),
        F.count_if(fraud & (F.col("fraud_type") == "behavioral_drift")).alias("behavioral_drift"),
        F.count_if(fraud & F.col("fraud_type").isNull()).alias("untyped_fraud"),
        F.when(F.count(fraud) > 0, F.count_if(fraud).cast("double") / F.count(fraud).cast("double")).alias("fraud_rate"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.max("transaction_timestamp").alias("last_timestamp"),
    )


def detector_overlap(scores: DataFrame) -> DataFrame:
    """Payments per combination of the three flags, with label counts and fraud rate.

    Shows how often the detectors fire together and how precise each
    combination is; at most eight rows from one map-side combined aggregate.
    """
    flags = ["flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift"]
    labelled = F.count(F.col("labeled_fraud"))
    fraud = F.count_if(F.col("labeled_fraud"))
    return (
        scores.groupBy(*flags)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            labelled.alias("labelled"),
            fraud.alias("fraud"),
            F.when(labelled > 0, fraud.cast("double") / labelled.cast("double")).alias("fraud_rate"),
        )
        .orderBy(*[F.desc(c) for c in flags])
    )


def merchant_category_risk(scores: DataFrame) -> DataFrame:
    """Alert volume, alert rate and mean score per merchant category.

    A NULL category forms its own group. Rates are unrounded; confirmed
    alerts are detected payments labelled fraud.
    """
    detected = F.count_if(F.col("detected_fraud"))
    return (
        scores.groupBy("merchant_category")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            detected.alias("alerts"),
            F.count_if(F.col("detected_fraud") & F.col("labeled_fraud")).alias("confirmed_alerts"),
            F.sum("amount").alias("amount"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
        .withColumn("alert_rate", F.col("alerts").cast("double") / F.col("payments").cast("double"))
        .select("merchant_category", "payments", "alerts", "confirmed_alerts", "alert_rate", "amount", "avg_risk_score")
        .orderBy(F.desc("alerts"), F.asc_nulls_last("merchant_category"))
    )


def card_home_distance(staged: DataFrame, cardholders: DataFrame, away_miles: float = 100.0) -> DataFrame:
    """Per card with a profile: payments, payments farther than ``away_miles``
    from the profile's home position, their share and the farthest distance.

    Payments are first counted per (card, position), combining map-side, so a
    card that pays many times from one place becomes one row before the join
    with the profiles; distances are computed once per distinct position.
    Cards without a profile have no home and no row.
    """
    spots = staged.groupBy("user_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
    homes = cardholders.select("user_id", "home_city", "home_country", "home_lat", "home_lon")
    dist = haversine_miles("home_lat", "home_lon", "latitude", "longitude")
    away = F.when(F.col("_d") > away_miles, F.col("_n")).otherwise(F.lit(0))
    return (
        spots.join(homes, "user_id")
        .withColumn("_d", dist)
        .groupBy("user_id", "home_city", "home_country")
        .agg(
            F.sum("_n").alias("payments"),
            F.sum(away).alias("away_payments"),
            F.max("_d").alias("max_distance_miles"),
        )
        .withColumn("away_share", F.col("away_payments").cast("double") / F.col("payments").cast("double"))
        .select("user_id", "home_city", "home_country", "payments", "away_payments", "away_share", "max_distance_miles")
    )


def normalized_merchant() -> F.Column:
    """Merchant name as compared across acquirers: trimmed, runs of spaces
    collapsed to one, lower-cased; the whole name is kept."""
    return F.lower(F.trim(F.regexp_replace(F.col("merchant_name"), " +", " ")))


def merchant_risk(scores: DataFrame) -> DataFrame:
    """Alert volume, alert rate and mean score per normalized merchant name.

    Finds merchants where fraud repeats. A NULL name forms its own group.
    One map-side combined aggregate, so a merchant with a very large share of
    the payments sends one partial row per task to the shuffle.
    """
    detected = F.count_if(F.col("detected_fraud"))
    return (
        scores.groupBy(normalized_merchant().alias("merchant"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            detected.alias("alerts"),
            F.count_if(F.col("detected_fraud") & F.col("labeled_fraud")).alias("confirmed_alerts"),
            F.countDistinct("user_id").alias("cards"),
            F.sum("amount").alias("amount"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
        .withColumn("alert_rate", F.col("alerts").cast("double") / F.col("payments").cast("double"))
        .select("merchant", "payments", "cards", "alerts", "confirmed_alerts", "alert_rate", "amount", "avg_risk_score")
    )


def common_purchase_points(staged: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, the payments that cards made there in the ``days`` before their first fraud.

    A high share points to a merchant where cards were compromised. Payments are
    first counted per merchant and card, so that the cards need no distinct count.
    """
    first = staged.where("is_fraud").groupBy("user_id").agg(F.min("transaction_timestamp").alias("_first"))
    time = F.col("transaction_timestamp")
    exposed = (time < F.col("_first")) & (time >= F.col("_first") - F.make_dt_interval(F.lit(days)))
    return (
        staged.select("user_id", "transaction_timestamp", normalized_merchant().alias("merchant"))
        .where("merchant <> ''")
        .join(first, "user_id", "left")
        .groupBy("merchant", "user_id")
        .agg(F.count("*").alias("_n"), F.count_if(exposed).alias("_exposed"))
        .groupBy("merchant")
        .agg(F.sum("_n").alias("payments"), F.sum("_exposed").alias("exposed_payments"), F.count_if(F.col("_exposed") > 0).alias("exposed_cards"))
        .select("merchant", "payments", "exposed_payments", (F.col("exposed_payments") / F.col("payments")).alias("exposed_share"), "exposed_cards")
    )
