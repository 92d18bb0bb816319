"""fraudlens: transaction fraud and risk analytics as Spark DataFrame jobs.

Detects impossible travel, velocity spikes and behavioral drift per card
holder, combines them into explainable risk scores, evaluates and calibrates
the detectors against labels, and produces reports, triage queues and
data-quality checks, in batch or incrementally.
"""

from fraudlens.config import DEFAULT_CONFIG, RiskConfig

__all__ = ["DEFAULT_CONFIG", "RiskConfig"]
