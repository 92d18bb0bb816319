"""Streaming: scores, alerts and hourly spend kept current from arriving payment files."""

from fraudlens.streaming.activity import card_activity, late_rows, start_activity_streams
from fraudlens.streaming.scores import ScoreUpdater, current_alerts, current_scores, start_scoring_stream

__all__ = [
    "ScoreUpdater", "card_activity", "current_alerts", "current_scores", "late_rows", "start_activity_streams", "start_scoring_stream",
]
