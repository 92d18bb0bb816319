"""The batch build: staged payments to every result table.

``risk_tables`` declares every table lazily; ``full_risk_build`` runs
it, cutting the lineage at the two points where many tables share one input:
the fused detector output (stored once, then projected into the three
detector tables) and the written risk scores (read back for attribution,
profiles and evaluation).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.operators import detectors, evaluation, quality, scoring
from fraudlens.plans.workspace import stored
from fraudlens.sources import readers, staging

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskTables:
    """Lazy DataFrames of one batch run."""

    staged: DataFrame
    quarantine: DataFrame
    cardholders: DataFrame
    detected: DataFrame
    scores: DataFrame
    alerts: DataFrame
    profiles: DataFrame
    evaluation: DataFrame
    calibration: DataFrame

    @property
    def travel(self) -> DataFrame:
        return detectors.impossible_travel(self.staged, detected=self.detected)

    @property
    def velocity(self) -> DataFrame:
        return detectors.velocity_spikes(self.staged, detected=self.detected)

    @property
    def drift(self) -> DataFrame:
        return detectors.behavioral_drift(self.staged, detected=self.detected)


def stored_detectors(staged: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fused detector output, stored once with the columns that the result tables have."""
    tables = schemas.STAGED_COLUMNS + schemas.TRAVEL_COLUMNS + schemas.VELOCITY_COLUMNS + schemas.DRIFT_COLUMNS
    return stored(detectors.detect_all(staged, config).select(*dict.fromkeys([*tables, "amount_sum_60s"])), "detected")


def risk_tables(staged: DataFrame, cardholders: DataFrame, config: RiskConfig = DEFAULT_CONFIG,
                quarantine: DataFrame | None = None, detected: DataFrame | None = None) -> RiskTables:
    """Declare every result table over staged payments and staged card holders.

    All three detectors come from one fused pass, so scores need no joins.
    """
    det = detected if detected is not None else detectors.detect_all(staged, config)
    scores = scoring.risk_scores(scoring.signals_from_detectors(det), config)
    alerts = scoring.fraud_attribution(scores)
    profiles = scoring.user_risk_profiles(scores, cardholders, config)
    ev = evaluation.model_evaluation(scores)
    cal = evaluation.threshold_calibration(det, det, det, config)
    q = quarantine if quarantine is not None else staged.sparkSession.createDataFrame([], "transaction_id string")
    return RiskTables(staged, q, cardholders, det, scores, alerts, profiles, ev, cal)


def tables_from_paths(spark: SparkSession, payments_path: str, cardholders_path: str,
                      config: RiskConfig = DEFAULT_CONFIG) -> RiskTables:
    """Read raw inputs with declared schemas, stage them and declare every table."""
    st = staging.stage_payments(readers.read_payments(spark, payments_path))
    holders = staging.stage_cardholders(readers.read_cardholders(spark, cardholders_path))
    return risk_tables(st.staged, holders, config, quarantine=st.quarantine)


RESULT_TABLES = (
    "travel_detector", "velocity_detector", "drift_detector", "risk_scores",
    "fraud_attribution", "user_risk_profiles", "model_evaluation", "threshold_calibration",
)

REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), True)])


def full_risk_build(spark: SparkSession, payments_path: str, cardholders_path: str, out_dir: str,
                    config: RiskConfig = DEFAULT_CONFIG, dispositions_path: str | None = None) -> DataFrame:
    """Run the batch build and write every result table under ``out_dir``.

    Writes ``quarantine`` and the eight result tables (each replacing an
    earlier run's output), then evaluates the data-quality rules and logs
    failures as warnings. Returns one row per result table with its row count
    as read back from storage.
    """
    raw = readers.read_payments(spark, payments_path)
    st = staging.stage_payments(raw, materialize=True)
    holders = staging.stage_cardholders(readers.read_cardholders(spark, cardholders_path))
    root = out_dir.rstrip("/")

    st.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    # One detector pass feeds three detector tables, the scores and calibration.
    detected = stored_detectors(st.staged, config)
    t = risk_tables(st.staged, holders, config, detected=detected)
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        written[name] = path
        return spark.read.parquet(path)

    write("travel_detector", t.travel)
    write("velocity_detector", t.velocity)
    write("drift_detector", t.drift)
    scores = write("risk_scores", t.scores)
    write("fraud_attribution", scoring.fraud_attribution(scores))
    profiles = write("user_risk_profiles", scoring.user_risk_profiles(scores, holders, config))
    ev = write("model_evaluation", evaluation.model_evaluation(scores))
    write("threshold_calibration", t.calibration)

    checked = {"payments": raw, "cardholders": holders, "risk_scores": scores,
               "user_risk_profiles": profiles, "model_evaluation": ev}
    if dispositions_path:
        checked["dispositions"] = readers.read_dispositions(spark, dispositions_path)
    try:
        quality.warn_failures(quality.quality_report(checked))
    except Exception as exc:  # quality checks warn, they never stop the run
        log.warning("data-quality checks could not run: %s", exc)

    counts = [(name, spark.read.parquet(written[name]).count()) for name in RESULT_TABLES]
    return spark.createDataFrame(counts, REPORT_SCHEMA)
