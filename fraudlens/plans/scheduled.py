"""The recurring production run: take in what has arrived and bring every result table up to date.

A run reads only deliveries since the last one. New payments, late ones included, go through
the repair of the stored tables, so only payments whose history they enter are computed anew.
A run is recorded last. One that was interrupted is done again by the next, from what
recorded runs had taken in.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.operators import evaluation, quality, scoring
from fraudlens.operators.groups import without_keys
from fraudlens.plans import repair
from fraudlens.plans.workspace import stored
from fraudlens.sources import sinks, staging

log = logging.getLogger(__name__)

COUNTS = ("new_payments", "rejected_payments", "late_payments", "alerts", "alerts_added", "alerts_withdrawn")
RUN = "run int, arrived_until timestamp_ntz, latest_payment timestamp_ntz, " + ", ".join(f"{c} bigint" for c in COUNTS)
#: Names of the detector tables in the quality rules.
DETECTORS = {"travel_detector": "impossible_travel", "velocity_detector": "velocity_spikes", "drift_detector": "behavioral_drift"}


def recorded_runs(spark: SparkSession, store_dir: str) -> list[Row]:
    """The finished runs in order, one row each."""
    try:
        return spark.read.schema(RUN).parquet(f"{store_dir}/runs").orderBy("run").collect()
    except AnalysisException:
        return []


def _taken_in(spark: SparkSession, store_dir: str, before: int, dates: list[dt.date]) -> DataFrame:
    """Ids that runs before this one took in or rejected; a copy has the event date of its first delivery."""
    ids = spark.read.schema("transaction_id string, run int, event_date date").parquet(f"{store_dir}/taken_in")
    return ids.where((F.col("run") < before) & F.col("event_date").isin(dates)).select("transaction_id")


def _export(spark: SparkSession, store_dir: str, holders: DataFrame, config: RiskConfig) -> dict[str, DataFrame]:
    """Write the result tables that analysts read, from the stored tables, and return them."""
    results = repair.read_results(spark, store_dir)
    scores = results.select(*repair.TABLES["risk_scores"])
    detected = {name: results.select(*repair.TABLES[table]) for name, table in DETECTORS.items()}
    tables = {
        "risk_scores": scores,
        "fraud_attribution": scoring.fraud_attribution(scores),
        "user_risk_profiles": scoring.user_risk_profiles(scores, holders, config),
        "model_evaluation": evaluation.model_evaluation(scores),
        "threshold_calibration": evaluation.threshold_calibration(*detected.values(), config),
    }
    folder = f"{store_dir}/export"
    failed = [r.table_name for r in sinks.export_tables(tables, folder).collect() if r.row_count is None]
    if failed:
        raise RuntimeError(f"tables not exported: {', '.join(failed)}")
    return detected | {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def update_results(spark: SparkSession, raw: DataFrame, holders: DataFrame, store_dir: str,
                   until: str | None = None, config: RiskConfig = DEFAULT_CONFIG) -> dict[str, int]:
    """Take in the deliveries of ``raw`` that arrived before ``until`` and since the last run.

    Returns how many payments were new, rejected and late, and how the alerts changed. A
    late payment isn't later than the latest one of earlier runs. Afterwards all stored
    tables equal a full build over everything that had arrived, whatever the times of the
    runs. Further copies of a payment change nothing, and without new payments nothing is written.
    """
    runs = recorded_runs(spark, store_dir)
    last, run = (runs[-1] if runs else None), len(runs) + 1
    arrived = F.col("ingested_at")
    instant = lambda t: F.lit(str(t)).cast("timestamp_ntz")
    # The last instant is read again, as more may have arrived in it; known ids are dropped.
    fresh = raw.where(arrived >= instant(last.arrived_until)) if last else raw
    fresh = fresh.where(arrived < instant(until)) if until else fresh
    days = fresh.select("transaction_id", F.to_date("timestamp").alias("event_date"))

    parts = staging.stage_payments(fresh, materialize=True)
    new, rejected = parts.staged, parts.quarantine
    if last:
        known = _taken_in(spark, store_dir, run, [r[0] for r in days.select("event_date").distinct().collect()])  # one per day
        known = stored(known, "known_ids")
        new, rejected = (without_keys(rows, known, "transaction_id") for rows in (new, rejected))
    new, rejected = stored(new.select(*schemas.STAGED_COLUMNS), "new_payments"), stored(rejected, "new_rejected")

    latest = last.latest_payment if last else None
    time = F.col("transaction_timestamp")
    late = F.count_if(time <= instant(latest)) if latest else F.lit(0).cast("bigint")
    seen = new.agg(F.count("*").alias("n"), late.alias("late"), F.max(time).alias("latest")).first()
    turned_away = rejected.count()
    counts = dict.fromkeys(COUNTS, 0) | {"alerts": last.alerts if last else 0}
    if not seen.n and not turned_away:
        return counts

    ids = new.select("transaction_id").unionByName(rejected.select("transaction_id")).join(days.distinct(), "transaction_id")
    ids.repartition("event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{store_dir}/taken_in/run={run}")
    rejected.write.mode("overwrite").parquet(f"{store_dir}/quarantine/run={run}")
    counts |= {"new_payments": seen.n, "rejected_payments": turned_away, "late_payments": seen.late}
    if seen.n and latest:
        repair.repair_late_payments(spark, store_dir, new, config)
    elif seen.n:
        repair.store_results(new, store_dir, config)

    if seen.n or latest:
        tables = _export(spark, store_dir, holders, config)
        try:
            quality.warn_failures(quality.quality_report(tables, quality.RESULT_RULES))
        except Exception as exc:  # quality checks warn, they never stop the run
            log.warning("data-quality checks could not run: %s", exc)
        alerts = tables["fraud_attribution"].select("transaction_id")
        alerts.write.mode("overwrite").parquet(f"{store_dir}/alert_ids/run={run}")
        counts["alerts"] = counts["alerts_added"] = alerts.count()
        if latest:
            before = spark.read.schema("transaction_id string, run int").parquet(f"{store_dir}/alert_ids").where(F.col("run") == run - 1)
            counts["alerts_added"] = alerts.join(before, "transaction_id", "left_anti").count()
            counts["alerts_withdrawn"] = before.join(alerts, "transaction_id", "left_anti").count()

    newest = max(filter(None, [seen.latest, latest]), default=None)
    end = fresh.agg(F.max("ingested_at")).first()[0]
    record = spark.createDataFrame([(run, end, newest, *(counts[c] for c in COUNTS))], RUN)
    record.coalesce(1).write.mode("append").parquet(f"{store_dir}/runs")
    return counts
