"""Recurring runs leave the tables as a full build over what had arrived, and report the difference."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.operators import detectors, scoring
from fraudlens.plans import repair, scheduled
from fraudlens.plans.workspace import stored
from fraudlens.sources import staging

TIMES = ("2025-05-10 12:00:00", "2025-09-01 00:00:00", None)


def test_runs_equal_full_builds(spark, data_root, tmp_path):
    raw, holders, store = jobs._raw(spark, f"{data_root}/odd"), jobs._holders(spark, f"{data_root}/odd"), str(tmp_path)
    seen, turned_away, alerts, latest = {}, set(), set(), None
    for until in TIMES:
        counts = scheduled.update_results(spark, raw, holders, store, until)
        arrived = raw.where(F.col("ingested_at") < F.lit(until).cast("timestamp_ntz")) if until else raw
        parts = staging.stage_payments(arrived, materialize=True)
        full = stored(scoring.risk_scores(scoring.signals_from_detectors(detectors.detect_all(parts.staged))), "full")
        rows = full.select("transaction_id", "transaction_timestamp", "detected_fraud", "risk_score").collect()
        now = {r.transaction_id for r in rows if r.detected_fraud}
        new = [r for r in rows if r.transaction_id not in seen]
        rejected = {r.transaction_id for r in parts.quarantine.collect()}
        late = sum(latest is not None and r.transaction_timestamp <= latest for r in new)
        assert counts == dict(zip(scheduled.COUNTS, (len(new), len(rejected - turned_away), late, len(now), len(now - alerts), len(alerts - now))))
        kept = repair.read_table(spark, store, "risk_scores").select("transaction_id", "transaction_timestamp", "detected_fraud", "risk_score")
        assert sorted(kept.collect()) == sorted(rows)
        exported = spark.read.parquet(f"{store}/export/fraud_attribution")
        assert {r.transaction_id for r in exported.select("transaction_id").collect()} == now
        seen, turned_away, alerts = {r.transaction_id for r in rows}, rejected, now
        latest = max(r.transaction_timestamp for r in rows)

    again = scheduled.update_results(spark, raw, holders, store)
    assert again == dict.fromkeys(scheduled.COUNTS, 0) | {"alerts": len(alerts)}
    assert len(scheduled.recorded_runs(spark, store)) == len(TIMES)
