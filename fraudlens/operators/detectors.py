"""The three fraud detectors and their building blocks.

All detectors read one shared per-card history (see ``history.card_history``),
so running all of them costs one pass over the payments. Each public function
takes staged payments and returns one row per payment.

* impossible travel: ground speed from the previous payment above a limit;
* velocity spike: many payments of a card within a short trailing window;
* behavioral drift: an amount far from the card's recent spend, in deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.functions.geo import haversine_miles
from fraudlens.functions.numeric import round_half_away
from fraudlens.operators.history import UNIT, card_history

MICROS_PER_HOUR = 3_600_000_000.0


def detector_columns(history: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derive every detector measure and flag from the per-card history.

    Flags are computed from unrounded values; the stored measures are rounded
    as the result tables define (recent mean 2 places; baseline mean and
    deviation 2 places and z 4 places for the drift table).
    """
    cfg = config
    gap = F.when(
        F.col("_prev_us").isNotNull(),
        (F.col("_us") - F.col("_prev_us")).cast("double") / F.lit(MICROS_PER_HOUR),
    )
    dist = haversine_miles("prev_latitude", "prev_longitude", "latitude", "longitude", cfg.earth_radius_miles)
    n_recent = F.col("recent_count")
    n_base = F.col("baseline_count")
    nan = F.lit(float("nan"))
    # A NaN or infinite amount in a frame makes its statistics NaN.
    recent_bad, base_bad = F.col("recent_nonfinite") > 0, F.col("baseline_nonfinite") > 0
    mean_base = F.when(base_bad, nan).when(n_base > 0, F.col("baseline_sum").cast("double") / UNIT / n_base.cast("double"))
    # n * sum(x^2) - sum(x)^2 is exact in decimals; zero means a flat history.
    spread = F.col("baseline_count").cast("decimal(20,0)") * F.col("baseline_sumsq") - F.col("baseline_sum") * F.col("baseline_sum")
    var_base = F.when(base_bad, nan).when(n_base > 0, spread.cast("double") / float(UNIT**2) / (n_base.cast("double") * n_base.cast("double")))
    std_base = F.when(base_bad, nan).otherwise(F.sqrt(F.greatest(var_base, F.lit(0.0))))
    z = F.when(
        (n_base >= cfg.drift_min_history) & (base_bad | (spread > 0)),
        (F.col("amount") - mean_base) / std_base,
    )
    out = (
        history.withColumn("time_gap_hours", gap)
        .withColumn("distance_miles", dist)
        .withColumn(
            "ground_speed_mph",
            F.when(F.col("time_gap_hours") > 0, F.col("distance_miles") / F.col("time_gap_hours")),
        )
        .withColumn("flag_impossible_travel", F.coalesce(F.col("ground_speed_mph") > cfg.max_speed_mph, F.lit(False)))
        .withColumn("txn_count_60s", n_recent)
        .withColumn("amount_sum_60s", F.when(recent_bad, nan).otherwise(F.col("recent_sum").cast("double") / UNIT))
        .withColumn("_avg_60s", F.col("amount_sum_60s") / n_recent.cast("double"))
        .withColumn("flag_velocity_spike", n_recent >= cfg.velocity_min_count)
        .withColumn("txn_count_30d", n_base)
        .withColumn("_avg_30d", mean_base)
        .withColumn("_std_30d", F.when(n_base > 0, std_base))
        .withColumn("_z", z)
        .withColumn("flag_behavioral_drift", F.coalesce(F.abs(F.col("_z")) > cfg.drift_max_z, F.lit(False)))
    )
    totals = ("recent_sum", "baseline_sum", "baseline_sumsq", "recent_nonfinite", "baseline_nonfinite")
    return out.select(
        *[c for c in out.columns if c not in totals],
        round_half_away("_avg_60s", 2).alias("amount_avg_60s"),
        round_half_away("_avg_30d", 2).alias("rolling_avg_30d"),
        round_half_away("_std_30d", 2).alias("rolling_std_30d"),
        round_half_away("_z", 4).alias("z_score"),
    )


def detect_all(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG, frames: tuple[str, ...] = ("recent", "baseline")) -> DataFrame:
    """Every detector column for every staged payment, in one pass.

    With fewer ``frames``, the columns that need the others are unknown.
    """
    return detector_columns(card_history(staged, config, frames=frames), config)


def previous_payment(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each payment with the same card's previous payment (by time, then id)."""
    return card_history(staged, config, frames=()).select(
        "transaction_id", "user_id", "transaction_timestamp", "prev_transaction_id",
        "prev_timestamp", "prev_city", "prev_latitude", "prev_longitude",
    )


def time_since_previous(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours since the card's previous payment, exact to the microsecond."""
    return detect_all(staged, config, ()).select("transaction_id", "user_id", "transaction_timestamp", "time_gap_hours")


def haversine_distance(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Great-circle miles between a payment and the card's previous payment."""
    return detect_all(staged, config, ()).select(
        "transaction_id", "user_id", "latitude", "longitude", "prev_latitude", "prev_longitude", "distance_miles",
    )


def impossible_travel(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG, detected: DataFrame | None = None) -> DataFrame:
    """Travel detector table: previous payment, gap, distance, speed and flag."""
    d = detected if detected is not None else detect_all(staged, config, ())
    return d.select(*schemas.TRAVEL_COLUMNS)


def trailing_activity(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count, sum and mean amount of the card's payments in the trailing window."""
    return detect_all(staged, config, ("recent",)).select(
        "transaction_id", "user_id", "transaction_timestamp", "txn_count_60s", "amount_sum_60s", "amount_avg_60s",
    )


def velocity_spikes(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG, detected: DataFrame | None = None) -> DataFrame:
    """Velocity detector table: trailing-window measures and flag."""
    d = detected if detected is not None else detect_all(staged, config, ("recent",))
    return d.select(*schemas.VELOCITY_COLUMNS)


def rolling_baseline(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend baseline before each payment: count, mean and population deviation, unrounded."""
    return detect_all(staged, config, ("baseline",)).select(
        "transaction_id", "user_id", "transaction_timestamp", "txn_count_30d",
        F.col("_avg_30d").alias("rolling_avg_30d"), F.col("_std_30d").alias("rolling_std_30d"),
    )


def behavioral_drift(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG, detected: DataFrame | None = None) -> DataFrame:
    """Drift detector table: stored (rounded) baseline, z-score and flag."""
    d = detected if detected is not None else detect_all(staged, config, ("baseline",))
    return d.select(*schemas.DRIFT_COLUMNS)
