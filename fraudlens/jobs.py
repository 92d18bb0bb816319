"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as Parquet
(``payments.parquet``, ``cardholders.parquet``, ``dispositions.parquet``,
``cities.parquet``, ``city_pairs.parquet``). Every job reads the raw inputs
with declared schemas, stages them and returns a lazy DataFrame; jobs that
must store tables write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DISPOSITION_STATUSES
from fraudlens.operators import (
    cases, detectors, evaluation, fraud_model, inject, merchants, quality, reports, rollups, scoring, signal_shift, triage, weights,
)
from fraudlens.plans import adhoc, batch, incremental, repair, scheduled
from fraudlens.plans.workspace import ensure_checkpoint_dir, run_folder, stored
from fraudlens.sources import readers, sinks, staging

log = logging.getLogger(__name__)

SPLIT_TIME = "2025-07-01 00:00:00"
HOLDOUT_TIME = "2025-10-01 00:00:00"
RUN_TIMES = ("2025-04-01 00:00:00", "2025-07-01 00:00:00", "2025-10-01 00:00:00", None)


def _p(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    # Jobs may cut lineage with checkpoints; make sure the session has a folder.
    ensure_checkpoint_dir(spark)
    return readers.read_payments(spark, _p(data_dir, "payments"))


def _staged(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Staged payments; ``columns`` names those that the job needs, if not all."""
    raw = _raw(spark, data_dir)
    return staging.stage_payments(staging.delivered_columns(raw, columns) if columns else raw).staged


def _holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_cardholders(readers.read_cardholders(spark, _p(data_dir, "cardholders")))


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return readers.read_dispositions(spark, _p(data_dir, "dispositions"))


def _tables(spark: SparkSession, data_dir: str) -> batch.RiskTables:
    ensure_checkpoint_dir(spark)
    return batch.tables_from_paths(spark, _p(data_dir, "payments"), _p(data_dir, "cardholders"))


def _shared_tables(spark: SparkSession, data_dir: str) -> batch.RiskTables:
    """Result tables for jobs that read several of them.

    The fused detector output is stored once, so scores, alerts,
    profiles and evaluation all derive from one detector pass instead of each
    re-running it.
    """
    staged = _staged(spark, data_dir)
    detected = batch.stored_detectors(staged)
    return batch.risk_tables(staged, _holders(spark, data_dir), detected=detected)


def _listed(df: DataFrame) -> DataFrame:
    """Materialize a bounded top-k list that a job reads more than once."""
    return df.checkpoint(eager=True)


def _before_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transaction_timestamp") < F.lit(SPLIT_TIME).cast("timestamp_ntz"))


# --- staging and sinks --------------------------------------------------------

def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments: each transaction's earliest delivery, validated, values unchanged.

    Transactions that fail validation are written, with the reason, to a quarantine
    table in a new run folder; the log names it.
    """
    st = staging.stage_payments(_raw(spark, data_dir), materialize=True)
    path = run_folder(spark, "quarantine")
    st.quarantine.write.parquet(path)
    log.info("quarantined transactions are in %s", path)
    return st.staged


def stage_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holder profiles read with the declared schema, values unchanged."""
    return _holders(spark, data_dir)


def write_clustered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments written range-partitioned and sorted by card and time, read back."""
    files = sinks.files_for(_raw(spark, data_dir).count())
    return sinks.write_clustered_payments(_staged(spark, data_dir), run_folder(spark, "clustered_payments"), files)


def export_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five result tables written as Parquet folders; rows read back per table."""
    t = _shared_tables(spark, data_dir)
    tables = {
        "risk_scores": t.scores,
        "fraud_attribution": t.alerts,
        "user_risk_profiles": t.profiles,
        "model_evaluation": t.evaluation,
        "threshold_calibration": t.calibration,
    }
    return sinks.export_tables(tables, run_folder(spark, "gold"))


def full_risk_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch build written to a run folder; rows per result table."""
    return batch.full_risk_build(
        spark, _p(data_dir, "payments"), _p(data_dir, "cardholders"), run_folder(spark, "risk_build"),
        dispositions_path=_p(data_dir, "dispositions"),
    )


# --- detectors ----------------------------------------------------------------

def previous_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with the same card's previous payment (by time, then id)."""
    return detectors.previous_payment(_staged(spark, data_dir))


def time_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the card's previous payment."""
    return detectors.time_since_previous(_staged(spark, data_dir))


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles between each payment and the card's previous payment."""
    return detectors.haversine_distance(_staged(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel detector: ground speed from the previous payment, flagged above 500 mph."""
    return detectors.impossible_travel(_staged(spark, data_dir))


def trailing_activity_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean amount of the card's payments in the trailing 60 seconds."""
    return detectors.trailing_activity(_staged(spark, data_dir))


def velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity detector: flagged at 10 or more payments within 60 seconds."""
    return detectors.velocity_spikes(_staged(spark, data_dir))


def rolling_baseline_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation of the card's previous 30 days of spend."""
    return detectors.rolling_baseline(_staged(spark, data_dir))


def behavioral_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift detector: z-score against the 30-day baseline, flagged beyond 3 deviations."""
    return detectors.behavioral_drift(_staged(spark, data_dir))


# --- scoring ------------------------------------------------------------------

def combine_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals joined from detector tables stored for the first half of the year."""
    staged = _staged(spark, data_dir)
    det = stored(detectors.detect_all(_before_split(staged)), "detectors")
    return scoring.combine_signals(
        staged,
        detectors.impossible_travel(staged, detected=det),
        detectors.velocity_spikes(staged, detected=det),
        detectors.behavioral_drift(staged, detected=det),
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score, tier and detection flag of every staged payment, with evidence."""
    return _tables(spark, data_dir).scores


def weighted_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with weights 60/60/0 and cutoffs 110/35/25, capped at 100."""
    det = detectors.detect_all(_staged(spark, data_dir))
    return scoring.weighted_risk_scores(scoring.signals_from_detectors(det), (60, 60, 0), (110, 35, 25))


def fraud_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts: detected payments with their primary cause and label outcome."""
    return _tables(spark, data_dir).alerts


def user_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk profile per card holder with scored payments."""
    return _tables(spark, data_dir).profiles


# --- evaluation ---------------------------------------------------------------

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the detectors, overall and per fraud type."""
    return evaluation.confusion_matrix(_tables(spark, data_dir).scores)


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1, accuracy and false-positive rate, overall and per type."""
    return _tables(spark, data_dir).evaluation


def speed_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel detector metrics at each speed threshold of the grid."""
    return evaluation.speed_sweep(_tables(spark, data_dir).travel)


def velocity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity detector metrics at each count threshold of the grid."""
    return evaluation.velocity_sweep(_tables(spark, data_dir).velocity)


def zscore_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift detector metrics at each z threshold of the grid."""
    return evaluation.zscore_sweep(_tables(spark, data_dir).drift)


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three threshold sweeps stacked."""
    return _tables(spark, data_dir).calibration


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type precision, recall and F1 as long rows for charts."""
    return evaluation.metrics_long(_tables(spark, data_dir).evaluation)


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall confusion matrix as four actual-by-predicted cells."""
    return evaluation.confusion_grid(_tables(spark, data_dir).evaluation)


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's calibration threshold with the highest F1."""
    return evaluation.best_thresholds(_tables(spark, data_dir).calibration)


# --- data quality -------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment rows without an amount."""
    return quality.check_not_null(_raw(spark, data_dir), "amount")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered on more than one raw row."""
    return quality.check_unique(_raw(spark, data_dir), "transaction_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst decisions whose value is not one of the five statuses."""
    return quality.check_accepted_values(_decisions(spark, data_dir), "disposition", DISPOSITION_STATUSES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of every declared data-quality rule over inputs and results; failing rules are logged as warnings."""
    t = _shared_tables(spark, data_dir)
    report = stored(quality.quality_report({
        "payments": _raw(spark, data_dir),
        "cardholders": t.cardholders,
        "dispositions": _decisions(spark, data_dir),
        "risk_scores": t.scores,
        "user_risk_profiles": t.profiles,
        "model_evaluation": t.evaluation,
    }), "quality_report")
    quality.warn_failures(report)
    return report


def result_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of the rules that stored result tables must meet; failing rules are logged as warnings."""
    folder = run_folder(spark, "risk_build")
    batch.full_risk_build(spark, _p(data_dir, "payments"), _p(data_dir, "cardholders"), folder)
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in batch.RESULT_TABLES}
    report = quality.quality_report(tables, quality.RESULT_RULES, checked_rows=True)
    quality.warn_failures(report)
    return report


# --- anomaly injection --------------------------------------------------------

def inject_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log plus planted impossible-travel pairs."""
    return inject.inject_travel(
        _staged(spark, data_dir),
        readers.read_city_pairs(spark, _p(data_dir, "city_pairs")),
        readers.read_cities(spark, _p(data_dir, "cities")),
    )


def inject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log plus planted bursts of small payments."""
    return inject.inject_bursts(_staged(spark, data_dir))


def inject_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log plus planted unusually large payments."""
    return inject.inject_drift(_staged(spark, data_dir), _holders(spark, data_dir))


def injected_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation over the log with planted anomalies; the log is built once."""
    log = stored(inject.inject_all(
        _staged(spark, data_dir), _holders(spark, data_dir),
        readers.read_city_pairs(spark, _p(data_dir, "city_pairs")),
        readers.read_cities(spark, _p(data_dir, "cities")),
    ), "planted_log")
    return batch.risk_tables(log, _holders(spark, data_dir)).evaluation


# --- reports ------------------------------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the scored payments."""
    return reports.overview_kpis(_tables(spark, data_dir).scores)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-run summary: tiers, flags, cards at risk and detected share."""
    t = _shared_tables(spark, data_dir)
    return reports.run_summary(t.scores, t.profiles)


def alerts_by_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per primary cause."""
    return reports.alerts_by_attribution(_tables(spark, data_dir).alerts)


def alerts_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected payments per risk tier."""
    return reports.alerts_by_tier(_tables(spark, data_dir).scores)


def monthly_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per calendar month and primary cause."""
    return reports.monthly_alert_timeline(_tables(spark, data_dir).alerts)


def accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per label outcome."""
    return reports.accuracy_breakdown(_tables(spark, data_dir).alerts)


def top_alert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten city and country pairs with the most alerts."""
    return reports.top_alert_cities(_tables(spark, data_dir).alerts)


def travel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and top speed and mean distance of travel alerts."""
    return reports.travel_stats(_tables(spark, data_dir).alerts)


def top_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 fastest travel alerts."""
    return reports.top_travel_alerts(_tables(spark, data_dir).alerts)


def travel_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of up to 2,000 travel alerts for a map."""
    return reports.travel_hotspots(_tables(spark, data_dir).alerts)


def velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean burst size and mean amount of velocity alerts."""
    return reports.velocity_stats(_tables(spark, data_dir).alerts)


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 largest bursts of velocity alerts by card, city and minute."""
    return reports.velocity_bursts(_tables(spark, data_dir).alerts)


def drift_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and largest signed z of drift alerts."""
    return reports.drift_stats(_tables(spark, data_dir).alerts)


def top_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 drift alerts with the highest signed z."""
    return reports.top_drift_alerts(_tables(spark, data_dir).alerts)


def users_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders per risk tier, all four tiers listed."""
    return reports.users_by_tier(_tables(spark, data_dir).profiles)


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 riskiest card holders."""
    return reports.top_risk_users(_tables(spark, data_dir).profiles)


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel, velocity and drift flags summed over the 500 riskiest card holders."""
    return reports.flag_totals(reports.top_risk_users(_tables(spark, data_dir).profiles))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground speeds of the fastest travel alerts in 50 equal bins."""
    listed = _listed(reports.top_travel_alerts(_tables(spark, data_dir).alerts))
    return reports.histogram(listed, "ground_speed_mph", 50)


def burst_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the largest velocity bursts in 30 equal bins."""
    listed = _listed(reports.velocity_bursts(_tables(spark, data_dir).alerts))
    return reports.histogram(listed, "txn_count", 30)


def zscore_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed z of the top drift alerts in 50 equal bins."""
    listed = _listed(reports.top_drift_alerts(_tables(spark, data_dir).alerts))
    return reports.histogram(listed, "z_score", 50)


def user_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk scores of the riskiest card holders in 50 equal bins."""
    listed = _listed(reports.top_risk_users(_tables(spark, data_dir).profiles))
    return reports.histogram(listed, "avg_risk_score", 50)


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-scoring detected payments."""
    return reports.top_risk_transactions(_tables(spark, data_dir).scores)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by label and fraud type, fraud rate and time range of staged payments."""
    return reports.dataset_profile(_staged(spark, data_dir, ["transaction_timestamp", "is_fraud", "fraud_type"]))


# --- triage -------------------------------------------------------------------

def _queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.triage_queue(_tables(spark, data_dir).alerts)


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst queue: the first 100 CRITICAL alerts by score."""
    return _queue(spark, data_dir)


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable evidence line per queued alert."""
    return triage.alert_evidence(_queue(spark, data_dir))


def apply_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queued alert's latest analyst decision, NEW when none."""
    return triage.apply_dispositions(_listed(_queue(spark, data_dir)), _decisions(spark, data_dir))


def triage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue size and reviewed, confirmed and false-positive decision counts."""
    return triage.triage_progress(_queue(spark, data_dir), _decisions(spark, data_dir))


def disposition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per latest analyst decision."""
    return triage.disposition_counts(_decisions(spark, data_dir))


def triage_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue with evidence lines and current decisions, as one table."""
    return triage.triage_worklist(_listed(_queue(spark, data_dir)), _decisions(spark, data_dir))


def export_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest decision per transaction written as CSV with a header, read back."""
    latest = triage.latest_status(_decisions(spark, data_dir))
    return sinks.export_dispositions(latest, run_folder(spark, "dispositions_csv"))


def disposition_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's current status, kept in a stored table into which decisions are merged.

    The days' batches are merged a quarter at a time, as for a backlog, and the last quarter
    is merged once more, which changes nothing.
    """
    path = run_folder(spark, "status")
    made = _decisions(spark, data_dir).withColumn("quarter", F.date_trunc("quarter", "decided_at"))
    quarters = [r[0] for r in made.select("quarter").distinct().orderBy("quarter").collect()]
    for quarter in [*quarters, *quarters[-1:]]:
        triage.merge_decisions(spark, made.where(F.col("quarter") == F.lit(quarter)), path)
    status = triage.recorded_status(spark, path)
    return triage.latest_status(made) if status is None else status


# --- incremental --------------------------------------------------------------

def new_payments_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments later than the latest time stored for the first half-year."""
    staged = _staged(spark, data_dir)
    travel = stored(detectors.impossible_travel(_before_split(staged)), "travel_detector")
    return incremental.new_payments_since_mark(staged, travel)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that arrive after nightly runs already passed their event time."""
    return incremental.late_arrivals(_raw(spark, data_dir))


def incremental_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run over the first half of the year, second over all; rows the second appends."""
    staged = stored(incremental.staged_with_arrival(_raw(spark, data_dir)), "staged")
    store = run_folder(spark, "incremental")
    incremental.incremental_detect(spark, _before_split(staged), store)
    return incremental.incremental_detect(spark, staged, store).appended_travel


# --- weights and ad-hoc SQL ---------------------------------------------------

def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weights of the risk score fitted to the fraud labels."""
    return weights.learned_signal_weights(_tables(spark, data_dir).scores)


ADHOC_EXAMPLE = """
SELECT a.primary_fraud_attribution, a.risk_tier, count(*) AS alerts,
       sum(a.amount) AS amount, avg(p.total_transactions) AS avg_card_volume
FROM fraud_attribution a JOIN user_risk_profiles p ON p.user_id = a.user_id
GROUP BY a.primary_fraud_attribution, a.risk_tier
"""


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example ad-hoc query over the registered result tables."""
    t = _shared_tables(spark, data_dir)
    tables = {
        "risk_scores": t.scores, "fraud_attribution": t.alerts, "user_risk_profiles": t.profiles,
        "model_evaluation": t.evaluation, "threshold_calibration": t.calibration,
        "payments": _staged(spark, data_dir), "cardholders": t.cardholders,
        "dispositions": _decisions(spark, data_dir),
    }
    return adhoc.adhoc_sql(spark, tables, ADHOC_EXAMPLE)


# --- further reports ----------------------------------------------------------

def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and fraud rate per combination of the three flags."""
    return reports.detector_overlap(_tables(spark, data_dir).scores)


def merchant_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume, rate and mean score per merchant category."""
    return reports.merchant_category_risk(_tables(spark, data_dir).scores)


def monthly_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold calibration per calendar month."""
    return evaluation.monthly_calibration(detectors.detect_all(_staged(spark, data_dir)))


def card_home_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, payments far from the profile's home position and their share."""
    return reports.card_home_distance(_staged(spark, data_dir), _holders(spark, data_dir))


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume, rate and mean score per normalized merchant name."""
    return reports.merchant_risk(_tables(spark, data_dir).scores)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, payments made shortly before the card's first fraud, and their share."""
    return reports.common_purchase_points(_staged(spark, data_dir, ["user_id", "transaction_timestamp", "merchant_name", "is_fraud"]))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's alerts grouped into incidents, with at most an hour from one alert to the next."""
    return triage.alert_incidents(_tables(spark, data_dir).alerts, _decisions(spark, data_dir))


def analyst_feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, rejected and open alerts per detector, and confirmed frauds that none flagged."""
    return triage.analyst_feedback_report(_tables(spark, data_dir).scores, _decisions(spark, data_dir))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's threshold chosen on past payments and measured on the following quarter."""
    return evaluation.walk_forward_validation(detectors.detect_all(_staged(spark, data_dir)))


def fraud_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of the last quarter's payments, by a model trained on earlier labels."""
    detected = stored(detectors.detect_all(_staged(spark, data_dir)), "detected")
    return fraud_model.fraud_model_holdout(detected, HOLDOUT_TIME, run_folder(spark, "fraud_model"))


# --- cases, merchants and cards ---------------------------------------------------

def late_payment_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late payments brought into the stored detector and score tables; the alerts that this changes.

    The tables first hold the payments that nightly runs took in on time.
    """
    arrivals = stored(incremental.staged_with_arrival(_raw(spark, data_dir)), "staged")
    marked = incremental.with_marks(arrivals)
    is_late = F.coalesce(F.col("transaction_timestamp") <= F.col("mark"), F.lit(False))
    store = run_folder(spark, "results")
    repair.store_results(marked.where(~is_late), store)
    return repair.repair_late_payments(spark, store, marked.where(is_late))


def scheduled_risk_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly production runs over what had arrived by then; new payments and changed alerts per run."""
    raw, holders, store = _raw(spark, data_dir), _holders(spark, data_dir), run_folder(spark, "scheduled")
    runs = [scheduled.update_results(spark, raw, holders, store, until) for until in RUN_TIMES]
    rows = [(n, *(counts[c] for c in scheduled.COUNTS)) for n, counts in enumerate(runs, 1)]
    return spark.createDataFrame(rows, "run_no int, " + ", ".join(f"{c} bigint" for c in scheduled.COUNTS))


def merchant_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of merchant names so alike that they may be one merchant."""
    return merchants.merchant_aliases(_staged(spark, data_dir, ["merchant_name"]))


def merchant_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a merchant had far more or fewer payments than on earlier equal weekdays."""
    return merchants.merchant_volume_anomalies(_staged(spark, data_dir, ["merchant_name", "transaction_timestamp"]))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with frauds, grouped by frauds at the same places and times."""
    return cases.fraud_rings(_staged(spark, data_dir, ["user_id", "transaction_timestamp", "merchant_name", "city", "is_fraud"]))


def probe_then_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards tried out with several tiny payments, and the large payments that followed."""
    return cases.probe_then_spend(stored(_staged(spark, data_dir, ["user_id", "transaction_timestamp"]), "staged"))


def decision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analyst decision with the card's alerts and confirmed frauds up to that moment."""
    t = _shared_tables(spark, data_dir)
    return cases.decision_context(_decisions(spark, data_dir), t.detected, stored(t.alerts, "alerts"))


def joint_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of the three detectors' thresholds, measured together."""
    return evaluation.joint_threshold_search(detectors.detect_all(_staged(spark, data_dir)))


def distinct_cards_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cards per month, country and category and in total, from stored daily summaries."""
    path = run_folder(spark, "daily_cards")
    rollups.store_daily_cards(_staged(spark, data_dir, ["user_id", "transaction_timestamp", "country", "merchant_category"]), path)
    return rollups.distinct_cards_rollup(spark, path)


def signal_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's payments and detector signals have moved from all earlier months."""
    return signal_shift.signal_shift_report(_tables(spark, data_dir).scores)
