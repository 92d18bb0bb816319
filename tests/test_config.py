"""Settings validation and where jobs put checkpoints."""

from __future__ import annotations

import pytest

from fraudlens.config import RiskConfig
from fraudlens.plans.workspace import ensure_checkpoint_dir, run_folder


def test_defaults_are_the_documented_settings():
    cfg = RiskConfig()
    assert (cfg.max_speed_mph, cfg.velocity_window_seconds, cfg.velocity_min_count) == (500.0, 60, 10)
    assert (cfg.baseline_window_days, cfg.baseline_gap_seconds, cfg.drift_max_z, cfg.drift_min_history) == (30, 1, 3.0, 5)
    assert cfg.weights == (40, 35, 25) and cfg.cutoffs == (60, 35, 25)
    assert cfg.baseline_buckets == 30 * 86400 // 60


@pytest.mark.parametrize(
    "changes",
    [
        {"bucket_seconds": 0},
        {"bucket_seconds": 30},  # shorter than the velocity window
        {"bucket_seconds": 7 * 86400, "velocity_window_seconds": 60},  # baseline not two buckets
        {"bucket_seconds": 3600 * 7},  # does not divide the baseline window
    ],
)
def test_bucket_settings_are_checked(changes):
    with pytest.raises(ValueError):
        RiskConfig(**changes)


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == folder
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(folder.rstrip("/"))
