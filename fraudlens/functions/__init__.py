"""Column expressions shared by the operators: rounding, geometry, time, tiers."""

from fraudlens.functions.numeric import ratio_or_zero, round_half_away
from fraudlens.functions.geo import haversine_miles
from fraudlens.functions.timecols import epoch_micros, minute_start, month_start
from fraudlens.functions.tiers import risk_tier

__all__ = [
    "epoch_micros",
    "haversine_miles",
    "minute_start",
    "month_start",
    "ratio_or_zero",
    "risk_tier",
    "round_half_away",
]
