"""Tunable settings of the risk engine, in one frozen object.

Every detector threshold, window length, score weight, tier cutoff and
calibration grid lives here so that a run is fully described by one value.
The defaults are the documented settings of the rule-based detectors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MICROS_PER_SECOND = 1_000_000

# Risk tiers in severity order; the lowest needs no cutoff.
TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Archetypes: the evaluation name, the label value in fraud_type and the flag column.
ARCHETYPES = (
    ("IMPOSSIBLE_TRAVEL", "impossible_travel", "flag_impossible_travel"),
    ("VELOCITY_SPIKE", "velocity_spike", "flag_velocity_spike"),
    ("BEHAVIORAL_DRIFT", "behavioral_drift", "flag_behavioral_drift"),
)

# The five statuses an analyst can save for an alert.
DISPOSITION_STATUSES = ("NEW", "INVESTIGATING", "CONFIRMED_FRAUD", "FALSE_POSITIVE", "ESCALATED")


@dataclass(frozen=True)
class RiskConfig:
    """Detector, scoring and calibration settings.

    Windows are given in seconds. Cards with more than ``busy_card_payments``
    payments are processed per time slice of ``bucket_seconds``: a task then holds one
    card's payments of three slices, so a very busy card cannot pile up in one partition.
    The slice must be at least the velocity window and the baseline gap, and the
    baseline window must be a whole number (at least two) of slices.
    """

    max_speed_mph: float = 500.0
    velocity_window_seconds: int = 60
    velocity_min_count: int = 10
    baseline_window_days: int = 30
    baseline_gap_seconds: int = 1
    drift_max_z: float = 3.0
    drift_min_history: int = 5
    earth_radius_miles: float = 3959.0
    weights: tuple[float, float, float] = (40, 35, 25)  # travel, velocity, drift
    cutoffs: tuple[float, float, float] = (60, 35, 25)  # critical, high, medium
    speed_grid: tuple[float, ...] = (200, 300, 400, 500, 600, 700, 800)
    velocity_grid: tuple[float, ...] = (3, 5, 7, 8, 10, 12, 15, 20)
    zscore_grid: tuple[float, ...] = (1.5, 2, 2.5, 3, 3.5, 4, 5)
    bucket_seconds: int = 60
    busy_card_payments: int = 300_000  # some 150 MB in a task

    def __post_init__(self) -> None:
        if self.bucket_seconds <= 0:
            raise ValueError("bucket_seconds must be positive")
        if self.velocity_window_seconds > self.bucket_seconds:
            raise ValueError("velocity window must not exceed bucket_seconds")
        if self.baseline_gap_seconds > self.bucket_seconds:
            raise ValueError("baseline gap must not exceed bucket_seconds")
        baseline = self.baseline_window_days * 86_400
        if baseline % self.bucket_seconds or baseline // self.bucket_seconds < 2:
            raise ValueError("baseline window must be a multiple (>= 2) of bucket_seconds")

    @property
    def bucket_us(self) -> int:
        return self.bucket_seconds * MICROS_PER_SECOND

    @property
    def velocity_us(self) -> int:
        return self.velocity_window_seconds * MICROS_PER_SECOND

    @property
    def baseline_us(self) -> int:
        return self.baseline_window_days * 86_400 * MICROS_PER_SECOND

    @property
    def baseline_gap_us(self) -> int:
        return self.baseline_gap_seconds * MICROS_PER_SECOND

    @property
    def baseline_buckets(self) -> int:
        return self.baseline_us // self.bucket_us

    def with_(self, **changes) -> "RiskConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = RiskConfig()
