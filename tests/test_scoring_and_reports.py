"""Scores, attribution, evaluation, histograms and triage on hand-built rows.

All ids, names and decisions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.operators import evaluation, reports, scoring, triage

FLAGS = ("flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift")


def signals(spark, rows):
    """rows: (id, travel, velocity, drift, labeled_fraud, labeled_fraud_type)."""
    ts = dt.datetime(2025, 5, 1, 10, 0, 0)
    data = [
        (tid, "u1", ts, 10.0, "Shop", "Retail", "Testville", "QQ", 1.0, 2.0, lab, typ, t, v, d,
         None, None, None, None, None, None, None, None, None)
        for tid, t, v, d, lab, typ in rows
    ]
    cols = ", ".join(
        f"{c} {t}" for c, t in zip(
            schemas.SIGNAL_COLUMNS,
            ["string", "string", "timestamp_ntz", "double", "string", "string", "string", "string", "double", "double",
             "boolean", "string", "boolean", "boolean", "boolean", "double", "double", "double", "string", "bigint",
             "double", "double", "double", "double"],
        )
    )
    return spark.createDataFrame(data, cols)


EXPECTED = {
    (False, False, False): (0, "LOW", None),
    (False, False, True): (25, "MEDIUM", "Behavioral Drift"),
    (False, True, False): (35, "HIGH", "Velocity Spike"),
    (True, False, False): (40, "HIGH", "Impossible Travel"),
    (False, True, True): (60, "CRITICAL", "MULTI: Velocity + Drift"),
    (True, False, True): (65, "CRITICAL", "MULTI: Travel + Drift"),
    (True, True, False): (75, "CRITICAL", "MULTI: Travel + Velocity"),
    (True, True, True): (100, "CRITICAL", "MULTI: Travel + Velocity"),
}


def test_all_flag_combinations(spark):
    combos = list(itertools.product([False, True], repeat=3))
    df = signals(spark, [(f"c{i}", *c, True, None) for i, c in enumerate(combos)])
    scores = scoring.risk_scores(df)
    alerts = {r["transaction_id"]: r for r in scoring.fraud_attribution(scores).collect()}
    for i, c in enumerate(combos):
        row = scores.filter(F.col("transaction_id") == f"c{i}").first()
        score, tier, cause = EXPECTED[c]
        assert (row["risk_score"], row["risk_tier"], row["detected_fraud"]) == (score, tier, any(c))
        if cause is None:
            assert f"c{i}" not in alerts
        else:
            assert alerts[f"c{i}"]["primary_fraud_attribution"] == cause


def test_custom_weights_cap_at_100(spark):
    df = signals(spark, [("a", True, True, False, None, None), ("b", False, False, True, None, None)])
    r = {x["transaction_id"]: x for x in scoring.weighted_risk_scores(df, (60, 60, 0), (110, 35, 25)).collect()}
    assert (r["a"]["risk_score"], r["a"]["risk_tier"]) == (100, "CRITICAL")
    assert (r["b"]["risk_score"], r["b"]["risk_tier"], r["b"]["detected_fraud"]) == (0, "LOW", True)


def test_labels_in_evaluation(spark):
    rows = [
        ("n", True, False, False, None, None),  # unlabelled: UNKNOWN, in no OVERALL cell
        ("t", True, False, False, True, None),  # fraud without type: FP for travel
        ("v", False, True, False, True, "velocity_spike"),
        ("m", False, False, False, True, "behavioral_drift"),
        ("l", False, False, False, False, None),
    ]
    scores = scoring.risk_scores(signals(spark, rows))
    acc = {r["transaction_id"]: r["detection_accuracy"] for r in scoring.fraud_attribution(scores).collect()}
    assert acc == {"n": "UNKNOWN", "t": "TRUE_POSITIVE", "v": "TRUE_POSITIVE"}
    ev = {r["archetype"]: r for r in evaluation.model_evaluation(scores).collect()}
    o = ev["OVERALL"]
    assert (o["true_positives"], o["false_positives"], o["false_negatives"], o["true_negatives"]) == (2, 0, 1, 1)
    assert o["total_samples"] == 4
    t = ev["IMPOSSIBLE_TRAVEL"]
    assert (t["true_positives"], t["false_positives"], t["total_samples"]) == (0, 2, 5)
    assert t["precision_score"] == 0.0 and t["recall_score"] == 0.0 and t["f1_score"] == 0.0
    assert ev["VELOCITY_SPIKE"]["f1_score"] == 1.0


def test_empty_evaluation_has_zero_counts(spark):
    empty = scoring.risk_scores(signals(spark, [("x", False, False, False, None, None)]).filter("false"))
    ev = {r["archetype"]: r for r in evaluation.model_evaluation(empty).collect()}
    assert set(ev) == {"OVERALL", "IMPOSSIBLE_TRAVEL", "VELOCITY_SPIKE", "BEHAVIORAL_DRIFT"}
    assert all(r["total_samples"] == 0 and r["accuracy"] is None for r in ev.values())


def detector_rows(spark, rows):
    """rows: (id, speed, count, z, is_fraud, fraud_type)."""
    return spark.createDataFrame(rows, "transaction_id string, ground_speed_mph double, txn_count_60s bigint, "
                                       "z_score double, is_fraud boolean, fraud_type string")


def test_sweeps_follow_three_valued_truth_and_monotone(spark):
    rows = [
        ("a", 650.0, 12, 3.0, True, "impossible_travel"),
        ("b", 250.0, 3, -4.2, True, "behavioral_drift"),
        ("c", None, 1, None, True, None),  # truth NULL: no cell
        ("d", 900.0, 20, 1.0, False, None),
        ("e", None, 10, 3.00004, None, "velocity_spike"),  # velocity truth NULL, other truths false
    ]
    det = detector_rows(spark, rows)
    cal = evaluation.threshold_calibration(det, det, det)
    got = {(r["archetype"], r["threshold_value"]): r for r in cal.collect()}
    assert len(got) == 22
    t500 = got[("IMPOSSIBLE_TRAVEL", 500.0)]
    assert (t500["tp"], t500["fp"], t500["fn"]) == (1, 1, 0)
    z3 = got[("BEHAVIORAL_DRIFT", 3.0)]  # a: 3.0 is not > 3; e: NULL AND false is false, so a false positive
    assert (z3["tp"], z3["fp"], z3["fn"]) == (1, 1, 0)
    for arch in ("IMPOSSIBLE_TRAVEL", "VELOCITY_SPIKE", "BEHAVIORAL_DRIFT"):
        seq = sorted((k[1], v["tp"], v["fp"]) for k, v in got.items() if k[0] == arch)
        assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(seq, seq[1:]))
    separate = evaluation.threshold_calibration(det, det.select("*"), det.select("*"))
    assert sorted(map(tuple, separate.collect())) == sorted(map(tuple, cal.collect()))
    assert evaluation.speed_sweep(det.filter("false")).count() == 0


def test_best_threshold_ties_go_to_smaller(spark):
    cal = spark.createDataFrame(
        [("X", 3.0, "u", 1, 0, 0, 1.0, 1.0, 0.5), ("X", 2.0, "u", 1, 0, 0, 1.0, 1.0, 0.5), ("X", 1.0, "u", 1, 0, 0, 1.0, 1.0, 0.4)],
        ", ".join(f"{c} {t}" for c, t in zip(schemas.CALIBRATION_COLUMNS,
                                               ["string", "double", "string", "bigint", "bigint", "bigint", "double", "double", "double"])),
    )
    assert evaluation.best_thresholds(cal).first()["threshold_value"] == 2.0


def test_histogram_bins(spark):
    vals = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    h = {r["bin"]: r for r in reports.histogram(vals, "v", 5).collect()}
    assert [h[i]["row_count"] for i in range(1, 6)] == [2, 2, 0, 0, 1]
    assert h[5]["bin_high"] == 10.0 and h[1]["bin_low"] == 0.0
    one = reports.histogram(spark.createDataFrame([(4.0,), (4.0,), (None,)], "v double"), "v", 50).collect()
    assert [(r["bin"], r["bin_low"], r["bin_high"], r["row_count"]) for r in one] == [(1, 4.0, 4.0, 2)]
    assert reports.histogram(spark.createDataFrame([(None,)], "v double"), "v", 5).count() == 0


def test_users_by_tier_lists_all_tiers(spark):
    prof = spark.createDataFrame([("u1", "HIGH"), ("u2", "HIGH")], "user_id string, user_risk_tier string")
    got = {r["user_risk_tier"]: r["user_count"] for r in reports.users_by_tier(prof).collect()}
    assert got == {"CRITICAL": 0, "HIGH": 2, "MEDIUM": 0, "LOW": 0}


def test_evidence_line_formats(spark):
    q = spark.createDataFrame(
        [("a", 1234.0, 12, 3.1), ("b", None, 0, -3.014), ("c", 0.0, None, 0.0)],
        "transaction_id string, ground_speed_mph double, txn_count_60s bigint, z_score double",
    )
    got = {r["transaction_id"]: r["evidence"] for r in triage.alert_evidence(q).collect()}
    assert got["a"] == "Ground Speed: 1,234 mph · Burst: 12 txns/60s · Z-Score: 3.10σ"
    assert got["b"] == "Z-Score: -3.01σ"
    assert got["c"] is None


def decisions(spark, rows):
    return spark.createDataFrame(
        [(seq, tid, d, dt.datetime(2025, 6, 1) + dt.timedelta(days=day), "AN-9") for seq, tid, d, day in rows],
        schemas.DISPOSITIONS,
    )


def test_latest_status_normalizes_and_ignores_invalid(spark):
    d = decisions(spark, [
        (1, "t1", "investigating", 0), (2, "t1", "CONFIRMED_FRAUD ", 0), (3, "t1", "bogus", 1),
        (4, "t2", None, 0), (5, "t3", "FALSE_POSITIVE", 2), (6, "t3", "NEW", 1),
    ])
    got = {r["transaction_id"]: r["disposition"] for r in triage.latest_status(d).collect()}
    assert got == {"t1": "CONFIRMED_FRAUD", "t3": "NEW"}
    counts = {r["disposition"]: r["transaction_count"] for r in triage.disposition_counts(d).collect()}
    assert counts == {"CONFIRMED_FRAUD": 1, "NEW": 1}


def test_status_merge_is_order_free_and_replay_safe(spark):
    d = decisions(spark, [(1, "t1", "NEW", 0), (2, "t1", "ESCALATED", 1), (3, "t2", "NEW", 1), (4, "t2", "x", 2)])
    a, b = d.filter("decision_seq <= 2"), d.filter("decision_seq > 2")
    forward = triage.merge_status(triage.merge_status(None, a), b)
    backward = triage.merge_status(triage.merge_status(triage.merge_status(None, b), a), b)
    assert sorted(map(tuple, forward.collect())) == sorted(map(tuple, backward.collect()))
    assert {r["transaction_id"]: r["decision_seq"] for r in forward.collect()} == {"t1": 2, "t2": 3}


def test_batches_of_decisions_can_be_merged_again(spark, scratch):
    rows = [(1, "t1", "NEW", 0), (2, "t1", " escalated", 1), (3, "t2", "NEW", 1), (4, "t2", "x", 2)]
    path = os.path.join(scratch, f"status-{uuid.uuid4().hex[:8]}")
    for part in (rows[2:], rows[:2], rows[2:]):
        triage.merge_decisions(spark, decisions(spark, part), path, buckets=3)
    found = triage.recorded_status(spark, path).collect()
    assert {r["transaction_id"]: (r["decision_seq"], r["disposition"]) for r in found} == {"t1": (2, "ESCALATED"), "t2": (3, "NEW")}


def test_queue_filters_and_sorts(spark):
    base = [
        ("a", "CRITICAL", 75, True, True, False, 10.0),
        ("b", "CRITICAL", 100, True, True, True, 99.999),
        ("c", "HIGH", 35, False, True, False, 5.0),
        ("d", "CRITICAL", 60, False, True, True, 500.0),
    ]
    rows = [(tid, "u", dt.datetime(2025, 1, 1), amt, "m", "cat", "x", "y", score, tier, "cause", 700.4, 3, 1.234, "UNKNOWN",
             t, v, d) for tid, tier, score, t, v, d, amt in base]
    cols = ", ".join(f"{c} {t}" for c, t in zip(
        triage.QUEUE_COLUMNS + list(FLAGS),
        ["string", "string", "timestamp_ntz", "double", "string", "string", "string", "string", "int", "string",
         "string", "double", "bigint", "double", "string", "boolean", "boolean", "boolean"]))
    alerts = spark.createDataFrame(rows, cols)
    assert [r["transaction_id"] for r in triage.triage_queue(alerts).collect()] == ["b", "a", "d"]
    assert [r["transaction_id"] for r in triage.triage_queue(alerts, tier=None, fraud_type="travel").collect()] == ["b", "a"]
    by_amount = triage.triage_queue(alerts, tier="all", sort="amount").collect()
    assert [r["transaction_id"] for r in by_amount] == ["d", "b", "a", "c"]
    assert by_amount[1]["amount"] == 100.0 and by_amount[1]["ground_speed_mph"] == 700.0
    with pytest.raises(ValueError):
        triage.triage_queue(alerts, sort="user_id")
