"""Properties of whole runs: partition counts change nothing; counts add up."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.operators import detectors, scoring
from fraudlens.plans.batch import full_risk_build
from fraudlens.sources import readers, staging

from compare import assert_same_rows

TOP_LISTS = ("top_travel_alerts", "top_drift_alerts", "velocity_bursts", "top_risk_users", "triage_queue", "top_alert_cities")


@pytest.mark.parametrize("name", TOP_LISTS)
def test_top_lists_do_not_depend_on_partitioning(name, spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(jobs, name)(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(few) > 0
    assert list(few.itertuples(index=False)) == list(many.itertuples(index=False))


def test_confusion_cells_add_up(spark, sf001):
    scores = jobs.risk_scores(spark, sf001).checkpoint()
    total = scores.count()
    labelled = scores.filter(F.col("labeled_fraud").isNotNull()).count()
    cm = {r["archetype"]: r for r in jobs.confusion_matrix(spark, sf001).collect()}
    cells = lambda r: r["true_positives"] + r["false_positives"] + r["false_negatives"] + r["true_negatives"]
    assert cells(cm["OVERALL"]) == labelled
    for arch in ("IMPOSSIBLE_TRAVEL", "VELOCITY_SPIKE", "BEHAVIORAL_DRIFT"):
        assert cells(cm[arch]) == total


def test_report_counts_add_up(spark, sf001):
    alerts = jobs.fraud_attribution(spark, sf001).count()
    assert sum(r["alert_count"] for r in jobs.alerts_by_attribution(spark, sf001).collect()) == alerts
    assert sum(r["alert_count"] for r in jobs.alerts_by_tier(spark, sf001).collect()) == alerts
    assert sum(r["alert_count"] for r in jobs.accuracy_breakdown(spark, sf001).collect()) == alerts
    profiles = jobs.user_risk_profiles(spark, sf001).count()
    assert sum(r["user_count"] for r in jobs.users_by_tier(spark, sf001).collect()) == profiles
    kpi = jobs.overview_kpis(spark, sf001).first()
    assert kpi["flagged"] == alerts


def test_rerunning_the_build_replaces_tables(spark, sf001, scratch):
    out = os.path.join(scratch, f"build-{uuid.uuid4().hex[:8]}")
    p, c = f"{sf001}/payments.parquet", f"{sf001}/cardholders.parquet"
    first = sorted(map(tuple, full_risk_build(spark, p, c, out).collect()))
    second = sorted(map(tuple, full_risk_build(spark, p, c, out).collect()))
    assert first == second and len(first) == 8
    assert_same_rows(spark.read.parquet(f"{out}/risk_scores").toPandas(), jobs.risk_scores(spark, sf001).toPandas())


ZONE_SENSITIVE = ("time_since_previous", "monthly_alert_timeline", "velocity_bursts", "late_arrivals", "rolling_baseline_30d")


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_ignore_session_zone_and_ansi_mode(name, spark, sf001):
    keys = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
        base = getattr(jobs, name)(spark, sf001).toPandas()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = getattr(jobs, name)(spark, sf001).toPandas()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(base) > 0
    assert_same_rows(other, base)


def test_joined_detector_tables_equal_fused_signals(spark, sf001):
    staged = staging.stage_payments(readers.read_payments(spark, f"{sf001}/payments.parquet")).staged
    det = detectors.detect_all(staged).checkpoint()
    joined = scoring.combine_signals(
        staged,
        detectors.impossible_travel(staged, detected=det),
        detectors.velocity_spikes(staged, detected=det),
        detectors.behavioral_drift(staged, detected=det),
    )
    assert_same_rows(joined.toPandas(), scoring.signals_from_detectors(det).toPandas())


def test_checks_prune_columns_and_push_filters(spark, sf001):
    unique_plan = jobs.check_unique(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transaction_id:string>" in unique_plan
    null_plan = jobs.check_not_null(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(amount)]" in null_plan
