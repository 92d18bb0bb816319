"""Risk tier from a score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_tier(score: Column, cutoffs=(60, 35, 25)) -> Column:
    """CRITICAL, HIGH, MEDIUM or LOW by ``>=`` against the three cutoffs."""
    critical, high, medium = cutoffs
    return (
        F.when(score >= critical, F.lit("CRITICAL"))
        .when(score >= high, F.lit("HIGH"))
        .when(score >= medium, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
