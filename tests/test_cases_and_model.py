"""Incidents, purchase points, analyst feedback and the fraud model on small cases.

All ids, names and decisions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fraudlens import jobs, schemas
from fraudlens.operators import fraud_model, quality, reports, triage

T0 = dt.datetime(2025, 12, 31, 23, 30)
FLAGS = "flag_impossible_travel boolean, flag_velocity_spike boolean, flag_behavioral_drift boolean"


def decisions(spark, rows):
    return spark.createDataFrame([(i, tid, status, T0, "AN-9") for i, (tid, status) in enumerate(rows)], schemas.DISPOSITIONS)


def test_incidents_join_alerts_up_to_the_gap(spark):
    at = lambda minutes, us=0: T0 + dt.timedelta(minutes=minutes, microseconds=us)
    rows = [
        ("a", "u1", at(0), 1.5, 40, "HIGH", True, False, False),
        ("b", "u1", at(60), 2.0, 60, "CRITICAL", False, True, True),  # exactly the gap, across the year's end
        ("c", "u1", at(60), 3.0, 25, "MEDIUM", False, False, True),
        ("d", "u1", at(120, 1), 4.0, 25, "MEDIUM", False, False, True),  # a microsecond more
        ("e", "U1", at(30), 5.0, 35, "HIGH", False, True, False),
    ]
    alerts = spark.createDataFrame(rows, f"transaction_id string, user_id string, transaction_timestamp timestamp_ntz, amount double, risk_score int, risk_tier string, {FLAGS}")
    made = decisions(spark, [("a", "NEW"), ("b", " escalated"), ("c", "bogus"), ("x", "NEW")])
    found = sorted(map(tuple, triage.alert_incidents(alerts, made).collect()))
    assert found == [
        ("U1", at(30), at(30), 1, 5.0, 0, 1, 0, 35, "HIGH", 0),
        ("u1", at(0), at(60), 3, 6.5, 1, 1, 2, 60, "CRITICAL", 1),
        ("u1", at(120, 1), at(120, 1), 1, 4.0, 0, 0, 1, 25, "MEDIUM", 0),
    ]


def test_incidents_go_on_over_days(spark):
    rng = random.Random(3)
    times = {u: sorted(T0 + dt.timedelta(minutes=rng.randrange(0, 4 * 1440, 5)) for _ in range(n)) for u, n in (("busy", 150), ("calm", 20))}
    times["night"] = [T0 + dt.timedelta(minutes=50 * n) for n in range(100)]  # one incident of several days
    rows = [(f"{u}{i}", u, t, 1.0, True, False, False, 40, "HIGH") for u, ts in times.items() for i, t in enumerate(ts)]
    alerts = spark.createDataFrame(rows, f"transaction_id string, user_id string, transaction_timestamp timestamp_ntz, amount double, {FLAGS}, risk_score int, risk_tier string")
    want = []
    for user, ts in times.items():
        starts = [i for i, t in enumerate(ts) if i == 0 or t - ts[i - 1] > dt.timedelta(minutes=60)]
        want += [(user, ts[a], ts[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(ts)])]
    found = triage.alert_incidents(alerts, decisions(spark, [("none", "NEW")])).select("user_id", "incident_start", "incident_end", "alert_count")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_feedback_counts_decisions_per_detector(spark):
    rows = [("a", True, True, True, False), ("b", True, False, True, False), ("c", True, False, True, False), ("d", False, False, False, False)]
    scores = spark.createDataFrame(rows, f"transaction_id string, detected_fraud boolean, {FLAGS}")
    made = decisions(spark, [("a", "CONFIRMED_FRAUD"), ("b", "FALSE_POSITIVE"), ("d", "confirmed_fraud"), ("x", "CONFIRMED_FRAUD")])
    assert {tuple(r) for r in triage.analyst_feedback_report(scores, made).collect()} == {
        ("OVERALL", 3, 1, 1, 1, 0.5, 1),
        ("IMPOSSIBLE_TRAVEL", 1, 1, 0, 0, 1.0, None),
        ("VELOCITY_SPIKE", 3, 1, 1, 1, 0.5, None),
        ("BEHAVIORAL_DRIFT", 0, 0, 0, 0, None, None),
    }


def test_purchase_points_count_the_month_before_the_first_fraud(spark):
    day = lambda n, us=0: T0 + dt.timedelta(days=n, microseconds=us)
    rows = [
        ("u1", day(0), "Corner  Shop ", None), ("u1", day(0, -1), "corner shop", False), ("u1", day(29), "CORNER SHOP", False),
        ("u1", day(30), None, True), ("u1", day(30), "Late Cafe", False), ("u1", day(40), "Late Cafe", True),
        ("u2", day(5), "corner shop", False), ("u2", day(6), "  ", False),
    ]
    staged = spark.createDataFrame(rows, "user_id string, transaction_timestamp timestamp_ntz, merchant_name string, is_fraud boolean")
    found = {tuple(r) for r in reports.common_purchase_points(staged).collect()}
    assert found == {("corner shop", 4, 2, 0.5, 1), ("late cafe", 2, 0, 0.0, 0)}


def test_result_rules_find_only_what_is_damaged(spark):
    good = spark.createDataFrame([("OVERALL", 1.0, 1.0, 1.0), ("X", 0.5, 0.5, 0.5)], "archetype string, precision_score double, recall_score double, f1_score double")
    damaged = good.unionByName(good.where("archetype = 'X'").withColumn("f1_score", F.lit(None).cast("double")))
    failures = lambda t: {r["rule"]: (r["checked_rows"], r["failures"]) for r in quality.quality_report({"model_evaluation": t}, quality.RESULT_RULES, checked_rows=True).collect()}
    assert len(quality.RESULT_RULES) == 21
    assert set(failures(good).values()) == {(2, 0)}
    found = failures(damaged)
    assert {rule for rule, (_, n) in found.items() if n} == {"model_evaluation.f1_score.not_null", "model_evaluation.archetype.unique"}
    assert {n for n, _ in found.values()} == {3}


def _chance(rows, column):
    """The chance that a random fraud has a higher value than a random other payment; ties count half."""
    ranks = rows[column].rank()
    fraud = rows["is_fraud"].astype(bool)
    n, m = fraud.sum(), (~fraud).sum()
    return (ranks[fraud].sum() - n * (n + 1) / 2) / (n * m)


def test_fraud_model_ranks_later_payments_at_least_as_well_as_the_score(spark, sf001):
    found = jobs.fraud_model_holdout(spark, sf001).toPandas()
    assert found["fraud_probability"].between(0, 1).all()
    assert len(found) == jobs.stage_payments(spark, sf001).where("transaction_timestamp >= '2025-10-01'").count()
    scores = jobs.risk_scores(spark, sf001).select("transaction_id", "risk_score").toPandas()
    labelled = found[found["is_fraud"].notna()].merge(scores, on="transaction_id")
    assert labelled["is_fraud"].sum() >= 30
    assert _chance(labelled, "fraud_probability") >= _chance(labelled, "risk_score")


def test_fraud_model_without_past_frauds(spark, scratch):
    columns = ", ".join(f"{c} double" for c in fraud_model.SIGNALS)
    rows = [(f"t{i}", "u1", T0 + dt.timedelta(days=i), False, *(1.0,) * len(fraud_model.SIGNALS)) for i in range(4)]
    detected = spark.createDataFrame(rows, f"transaction_id string, user_id string, transaction_timestamp timestamp_ntz, is_fraud boolean, {columns}")
    for past in (detected, detected.where("false")):
        found = fraud_model.fraud_model_holdout(past, str(T0 + dt.timedelta(days=2)), f"{scratch}/unused-model")
        assert {r["fraud_probability"] for r in found.collect()} <= {0.0}
