"""Sinks, incremental runs, data-quality rules and planted anomalies."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlens import jobs, schemas
from fraudlens.operators import detectors, inject, quality
from fraudlens.plans import incremental
from fraudlens.sources import readers, sinks, staging

from compare import assert_same_rows


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def staged_of(spark, data_dir):
    return staging.stage_payments(readers.read_payments(spark, f"{data_dir}/payments.parquet"))


def test_staging_keeps_earliest_delivery_and_quarantines(spark, data_root):
    st = staged_of(spark, f"{data_root}/odd")
    staged, quarantine = st.staged, st.quarantine
    assert staged.count() == staged.select("transaction_id").distinct().count()
    raw = readers.read_payments(spark, f"{data_root}/odd/payments.parquet")
    ids = raw.select("transaction_id").distinct().count()
    assert staged.count() + quarantine.count() == ids
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert staged.filter(F.col("amount").isNull() | F.col("latitude").isNull()).count() == 0
    # Reordering and repartitioning the input changes nothing.
    shuffled = staging.stage_payments(raw.repartition(7, "ingested_at").orderBy(F.rand(3))).staged
    assert_same_rows(shuffled.toPandas(), staged.toPandas())


def test_clustered_layout(spark, sf001, scratch):
    staged = staged_of(spark, sf001).staged
    path = fresh(scratch, "clustered")
    back = sinks.write_clustered_payments(staged, path, num_files=4, max_records_per_file=2000)
    assert back.count() == staged.count()
    ranges = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        t = pq.read_table(f, columns=["user_id", "transaction_timestamp", "transaction_id"]).to_pylist()
        if not t:
            continue
        keys = [(r["user_id"], r["transaction_timestamp"], r["transaction_id"]) for r in t]
        assert keys == sorted(keys), f
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert len(ranges) > 4  # the hot card spans several files
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_export_replaces_and_continues_past_failure(spark, scratch):
    folder = fresh(scratch, "export")
    good = spark.range(5)
    bad = spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("x"))
    first = {r["table_name"]: r["row_count"] for r in sinks.export_tables({"a": good, "b": bad}, folder).collect()}
    assert first == {"a": 5, "b": None}
    second = {r["table_name"]: r["row_count"] for r in sinks.export_tables({"a": spark.range(2)}, folder).collect()}
    assert second == {"a": 2}


def test_incremental_split_equals_full_build(spark, sf001, scratch):
    staged = staged_of(spark, sf001).staged
    store = fresh(scratch, "incr")
    split = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    first = incremental.incremental_detect(spark, staged.filter(F.col("transaction_timestamp") < split), store)
    assert first.full_build
    second = incremental.incremental_detect(spark, staged, store)
    assert not second.full_build and second.late.count() == 0
    stored = incremental.stored_detectors(spark, store)
    full = detectors.detect_all(staged).checkpoint()
    for name, cols in incremental.DETECTOR_TABLES.items():
        assert_same_rows(stored[name].select(*cols).toPandas(), full.select(*cols).toPandas())
    third = incremental.incremental_detect(spark, staged, store)
    assert third.appended_travel.count() == 0
    assert stored["travel_detector"].count() == staged.count()


def test_incremental_reports_late_rows(spark, sf001, scratch):
    staged = staged_of(spark, sf001).staged
    store = fresh(scratch, "late")
    split = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    early = staged.filter(F.col("transaction_timestamp") < split)
    held_back = early.orderBy("transaction_id").limit(3)
    incremental.incremental_detect(spark, early.join(held_back, "transaction_id", "left_anti"), store)
    run = incremental.incremental_detect(spark, staged, store)
    assert sorted(r[0] for r in run.late.select("transaction_id").collect()) == sorted(
        r[0] for r in held_back.select("transaction_id").collect()
    )
    refreshed = incremental.incremental_detect(spark, staged, store, full_refresh=True)
    assert refreshed.full_build and refreshed.appended_travel.count() == staged.count()


def made_up_staged(spark, ids):
    """Payments of one made-up card, a second apart, each delivered an hour later."""
    t0 = dt.datetime(2025, 4, 1, 9, 0, 0)
    rows = [(f"p{i}", "card-1", t0 + dt.timedelta(seconds=i), 1.0 + i, "Shop", "Retail", "Testville", "QQ", 0.0, 0.0, False, None) for i in ids]
    return spark.createDataFrame(rows, schemas.STAGED_PAYMENTS).withColumn(
        "first_ingested_at", F.col("transaction_timestamp") + F.expr("interval 1 hour")
    )


def test_stopped_run_is_done_again(spark, scratch, monkeypatch):
    """A run that fails between its detector rows and its commit leaves no trace."""
    store = fresh(scratch, "stopped")
    incremental.incremental_detect(spark, made_up_staged(spark, range(5)), store)
    everything = made_up_staged(spark, range(12))
    with monkeypatch.context() as m:
        m.setattr(incremental, "_commit", lambda *a: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            incremental.incremental_detect(spark, everything, store)
    assert incremental.stored_detectors(spark, store)["drift_detector"].count() == 5
    incremental.incremental_detect(spark, everything, store)
    full = detectors.detect_all(everything.select(*schemas.STAGED_COLUMNS))
    for name, rows in incremental.stored_detectors(spark, store).items():
        assert_same_rows(rows.toPandas(), full.select(*incremental.DETECTOR_TABLES[name]).toPandas())


def test_late_payments_name_arrival_and_mark(spark, scratch):
    store = fresh(scratch, "late-columns")
    incremental.incremental_detect(spark, made_up_staged(spark, [0, 1, 3]), store)
    late = incremental.incremental_detect(spark, made_up_staged(spark, range(5)), store).late.collect()
    t0 = dt.datetime(2025, 4, 1, 9, 0, 0)
    second = dt.timedelta(seconds=1)
    assert [tuple(r) for r in late] == [("p2", "card-1", t0 + 2 * second, t0 + 2 * second + dt.timedelta(hours=1), t0 + 3 * second)]


def delivery(i, day, hour, arrived_day, arrived_hour):
    times = dt.datetime(2025, 5, day, hour), dt.datetime(2025, 5, arrived_day, arrived_hour)
    return (i, "card-1", times[0], 1.0, "Shop", "Retail", "Testville", "QQ", 0.0, 0.0, False, None, times[1])


def test_late_arrivals_by_hand(spark):
    """Made-up deliveries: the run after 1 May sees b, so a, which arrives on 2 May, is late; c is not."""
    rows = [delivery("b", 1, 12, 1, 13), delivery("a", 1, 12, 2, 1), delivery("c", 1, 13, 2, 2), delivery("a", 1, 12, 3, 1)]
    found = incremental.late_arrivals(spark.createDataFrame(rows, schemas.RAW_PAYMENTS)).collect()
    noon = dt.datetime(2025, 5, 1, 12)
    assert [tuple(r) for r in found] == [("a", "card-1", noon, dt.datetime(2025, 5, 2, 1), noon)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_what_is_needed(spark, sf001):
    scans = [line for line in plan(jobs.dataset_profile(spark, sf001)).splitlines() if "ReadSchema" in line]
    assert scans and not any("merchant" in s or "city" in s for s in scans)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        late = plan(jobs.late_arrivals(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in late and "SortMergeJoin" not in late


def test_result_rules_find_a_corrupted_detector(spark):
    """A made-up travel table that lost a flag fails that rule alone."""
    travel = spark.createDataFrame([("t1", True), ("t2", None)], "transaction_id string, flag_impossible_travel boolean")
    report = quality.quality_report({"travel_detector": travel}, quality.RESULT_RULES).collect()
    assert {r["rule"]: r["failures"] for r in report} == {
        "travel_detector.transaction_id.not_null": 0, "travel_detector.flag_impossible_travel.not_null": 1,
    }


def test_new_rows_since_mark(spark, sf001):
    staged = staged_of(spark, sf001).staged
    assert incremental.new_payments_since_mark(staged, None).count() == staged.count()
    empty = staged.limit(0)
    assert incremental.new_payments_since_mark(staged, empty).count() == staged.count()


def test_quality_rules_find_planted_problems(spark, sf001):
    """A corrupted copy: a repeated id, a missing amount and an unknown tier."""
    scores = jobs.risk_scores(spark, sf001)
    one = scores.limit(1)
    corrupted = scores.unionByName(one).unionByName(
        one.withColumn("transaction_id", F.lit("made-up-id")).withColumn("risk_tier", F.lit("SEVERE"))
    )
    raw = readers.read_payments(spark, f"{sf001}/payments.parquet")
    report = {r["rule"]: r["failures"] for r in quality.quality_report({"payments": raw, "risk_scores": corrupted}).collect()}
    assert report["risk_scores.transaction_id.unique"] == 1
    assert report["risk_scores.risk_tier.accepted_values"] == 1
    assert report["payments.amount.not_null"] == quality.check_not_null(raw, "amount").count() > 0
    failing = quality.warn_failures(quality.quality_report({"risk_scores": corrupted}))
    assert {n for n, _ in failing} == {"risk_scores.transaction_id.unique", "risk_scores.risk_tier.accepted_values"}


def test_planting_is_deterministic_and_recovered(spark, sf001):
    staged = staged_of(spark, sf001).staged
    holders = staging.stage_cardholders(readers.read_cardholders(spark, f"{sf001}/cardholders.parquet"))
    pairs = readers.read_city_pairs(spark, f"{sf001}/city_pairs.parquet")
    cities = readers.read_cities(spark, f"{sf001}/cities.parquet")
    a = inject.inject_all(staged, holders, pairs, cities)
    b = inject.inject_all(staged.repartition(3), holders, pairs, cities)
    assert_same_rows(a.toPandas(), b.toPandas())
    planted = a.join(staged.select("transaction_id"), "transaction_id", "left_anti")
    assert planted.filter(~F.col("is_fraud")).count() == 0
    bursts = planted.filter(F.col("fraud_type") == "velocity_spike")
    assert bursts.count() > 0 and bursts.filter(~F.col("amount").between(0.01, 2.0)).count() == 0
    det = detectors.detect_all(a).join(planted.select("transaction_id"), "transaction_id", "left_semi")
    caught = det.filter(F.col("flag_impossible_travel") & (F.col("fraud_type") == "impossible_travel")).count()
    assert caught > 0
    assert a.select(*schemas.STAGED_COLUMNS).columns == schemas.STAGED_COLUMNS


def test_incremental_without_context_loses_history(spark, scratch):
    """A burst of ten split five and five: only a run with history flags the tenth."""
    t0 = dt.datetime(2025, 4, 1, 9, 0, 0)
    rows = [(f"p{i}", "card-1", t0 + dt.timedelta(seconds=i), 1.0, "Shop", "Retail", "Testville", "QQ", 0.0, 0.0, False, None)
            for i in range(10)]
    staged = spark.createDataFrame(rows, schemas.STAGED_PAYMENTS)
    first_half = staged.filter(F.col("transaction_id") < "p5")
    flags = {}
    for use_context in (True, False):
        store = fresh(scratch, "incr-ctx")
        incremental.incremental_detect(spark, first_half, store)
        incremental.incremental_detect(spark, staged, store, context=use_context)
        velocity = incremental.stored_detectors(spark, store)["velocity_detector"]
        flags[use_context] = velocity.filter("flag_velocity_spike").count()
    assert flags == {True: 1, False: 0}


@pytest.mark.parametrize("groups", [1, 2, 1 << 22])
def test_only_repeated_deliveries_are_compared_in_full(spark, monkeypatch, groups):
    monkeypatch.setattr("fraudlens.operators.groups.GROUPS", groups)
    rows = [("a", 3, "late copy"), ("a", 1, "first"), ("b", 5, "only"), ("c", 2, "same"), ("c", 2, "same"), (None, 4, "late copy"), (None, 2, "first")]
    raw = spark.createDataFrame(rows, "transaction_id string, ingested_at long, city string")
    first = staging.first_deliveries(raw)
    assert sorted(map(tuple, first.collect()), key=str) == sorted([("a", 1, "first"), ("b", 5, "only"), ("c", 2, "same"), (None, 2, "first")], key=str)
    # Others pass by, without a shuffle of their columns.
    assert "LeftAnti" in first._jdf.queryExecution().optimizedPlan().toString()
