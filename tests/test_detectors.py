"""Boundary cases of the detectors on small hand-built payment logs.

Card ids, merchants and places below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import RiskConfig
from fraudlens.functions.timecols import epoch_micros
from fraudlens.operators.detectors import detect_all
from fraudlens.operators.history import _with_time
from fraudlens.plans.batch import stored_detectors

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def payments(spark, rows):
    """rows: (id, user, seconds after T0 or datetime, amount, lat, lon[, city])."""
    out = []
    for r in rows:
        tid, user, t, amount, lat, lon = r[:6]
        city = r[6] if len(r) > 6 else "Testville"
        ts = t if isinstance(t, dt.datetime) else T0 + dt.timedelta(seconds=t)
        out.append((tid, user, ts, float(amount), "Shop", "Retail", city, "QQ", float(lat), float(lon), False, None))
    return spark.createDataFrame(out, schemas.STAGED_PAYMENTS)


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_distances_match_known_values(spark):
    df = payments(spark, [
        ("a0", "u1", 0, 1, 0, 0), ("a1", "u1", 3600, 1, 0, 1),
        ("b0", "u2", 0, 1, 0, 0), ("b1", "u2", 3600, 1, 0, 90),
        ("c0", "u3", 0, 1, 0, 0), ("c1", "u3", 3600, 1, 0, 180),
        ("d0", "u4", 0, 1, 0, 179.5), ("d1", "u4", 3600, 1, 0, -179.5),
    ])
    r = by_id(detect_all(df))
    assert r["a1"]["distance_miles"] == pytest.approx(69.0976, abs=1e-4)
    assert r["b1"]["distance_miles"] == pytest.approx(6218.7827, abs=1e-4)
    assert r["c1"]["distance_miles"] == pytest.approx(12437.5653, abs=1e-4)
    assert r["d1"]["distance_miles"] == pytest.approx(69.0976, abs=1e-4)
    assert r["a0"]["distance_miles"] is None


def test_speed_limit_is_strict(spark):
    df = payments(spark, [
        ("a0", "u1", 0, 1, 0, 0), ("a1", "u1", 497, 1, 0, 1),
        ("b0", "u2", 0, 1, 0, 0), ("b1", "u2", 498, 1, 0, 1),
    ])
    r = by_id(detect_all(df))
    assert r["a1"]["ground_speed_mph"] == pytest.approx(500.5056, abs=1e-4)
    assert r["a1"]["flag_impossible_travel"] is True
    assert r["b1"]["ground_speed_mph"] == pytest.approx(499.5006, abs=1e-4)
    assert r["b1"]["flag_impossible_travel"] is False


def test_first_row_and_same_instant(spark):
    df = payments(spark, [("a0", "u1", 0, 5, 0, 0), ("b0", "u2", 0, 5, 0, 0), ("b1", "u2", 0, 5, 50, 50)])
    r = by_id(detect_all(df))
    first = r["a0"]
    assert first["time_gap_hours"] is None and first["distance_miles"] is None
    assert first["ground_speed_mph"] is None and first["z_score"] is None
    assert first["txn_count_60s"] == 1 and first["txn_count_30d"] == 0
    assert first["flag_impossible_travel"] is False
    same = r["b1"]  # tie broken by id: b0 comes first
    assert same["prev_transaction_id"] == "b0"
    assert same["time_gap_hours"] == 0.0 and same["ground_speed_mph"] is None
    assert same["flag_impossible_travel"] is False


def test_frame_edges_to_the_microsecond(spark):
    us = dt.timedelta(microseconds=1)
    offsets = [
        dt.timedelta(0), dt.timedelta(seconds=60), dt.timedelta(seconds=60), dt.timedelta(seconds=60) + us,
        dt.timedelta(seconds=61), dt.timedelta(days=30), dt.timedelta(days=30) + us,
    ]
    rows = [(f"e{i}", "u1", T0 + o, 10 + i, 0, 0) for i, o in enumerate(offsets)]
    r = by_id(detect_all(payments(spark, rows)))
    assert [r[f"e{i}"]["txn_count_60s"] for i in range(7)] == [1, 3, 3, 3, 4, 1, 2]
    assert [r[f"e{i}"]["txn_count_30d"] for i in range(7)] == [0, 1, 1, 1, 3, 5, 4]


def test_epoch_micros_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 45),)], "ts timestamp_ntz")
        assert df.select(epoch_micros("ts")).first()[0] == 1710037845000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_burst_flags_tenth_row_and_ties(spark):
    seq = [(f"s{i:02d}", "u1", i, 1, 0, 0) for i in range(10)]
    tied = [(f"t{i:02d}", "u2", 0, 1, 0, 0) for i in range(10)]
    r = by_id(detect_all(payments(spark, seq + tied)))
    assert [r[f"s{i:02d}"]["flag_velocity_spike"] for i in range(10)] == [False] * 9 + [True]
    assert all(r[f"t{i:02d}"]["flag_velocity_spike"] for i in range(10))


@pytest.mark.parametrize(
    "last, z, flagged",
    [(13.0, 3.0, False), (13.01, 3.01, True), (6.99, -3.01, True), (13.00004, 3.0, True)],
)
def test_z_limit_uses_unrounded_z(spark, last, z, flagged):
    history = [(f"h{i}", "u1", 3600 * i, a, 0, 0) for i, a in enumerate([9, 11, 9, 11, 9, 11])]
    r = by_id(detect_all(payments(spark, history + [("x", "u1", 3600 * 6, last, 0, 0)])))
    assert r["x"]["z_score"] == pytest.approx(z, abs=1e-9)
    assert r["x"]["flag_behavioral_drift"] is flagged
    assert r["x"]["rolling_avg_30d"] == 10.0 and r["x"]["rolling_std_30d"] == 1.0


def test_short_or_flat_history_has_no_z(spark):
    short = [(f"a{i}", "u1", 3600 * i, a, 0, 0) for i, a in enumerate([9, 11, 9, 11, 500])]
    flat = [(f"b{i}", "u2", 3600 * i, 7.5, 0, 0) for i in range(5)] + [("b5", "u2", 3600 * 5, 900, 0, 0)]
    r = by_id(detect_all(payments(spark, short + flat)))
    assert r["a4"]["z_score"] is None and r["a4"]["flag_behavioral_drift"] is False
    assert r["b5"]["z_score"] is None and r["b5"]["flag_behavioral_drift"] is False


def test_previous_payment_has_no_time_limit(spark):
    rows = [("a0", "u1", 0, 1, 10, 10, "Oldtown"), ("a1", "u1", 86400 * 200, 1, 10, 10, "Newtown")]
    r = by_id(detect_all(payments(spark, rows)))
    assert r["a1"]["prev_transaction_id"] == "a0" and r["a1"]["prev_city"] == "Oldtown"
    assert r["a1"]["txn_count_30d"] == 0


def naive(df):
    """Plain per-card windows: the definition the bucketed operator must equal."""
    us = epoch_micros("transaction_timestamp")
    w = Window.partitionBy("user_id").orderBy("transaction_timestamp", "transaction_id")
    r60 = Window.partitionBy("user_id").orderBy("_us").rangeBetween(-60_000_000, 0)
    r30 = Window.partitionBy("user_id").orderBy("_us").rangeBetween(-2_592_000_000_000, -1_000_000)
    return df.withColumn("_us", us).select(
        "transaction_id",
        F.lag("transaction_id").over(w).alias("prev_transaction_id"),
        F.count(F.lit(1)).over(r60).alias("txn_count_60s"),
        F.sum("amount").over(r60).alias("amount_sum_60s"),
        F.count(F.lit(1)).over(r30).alias("txn_count_30d"),
        F.avg("amount").over(r30).alias("avg_30d"),
        F.stddev_pop("amount").over(r30).alias("std_30d"),
    )


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_bucketed_history_equals_plain_windows(spark, bucket_seconds):
    """Random logs with one hot card, ties, sub-second times and long gaps."""
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(0, 30)}"
        base = rnd.choice([rnd.uniform(0, 90 * 86400), rnd.uniform(0, 600)])
        t = T0 + dt.timedelta(seconds=round(base, rnd.choice([0, 0, 3, 6])))
        rows.append((f"x{i:05d}", user, t, round(rnd.uniform(-5, 900), 2), rnd.uniform(-60, 60), rnd.uniform(-170, 170)))
    rows += [(f"tie{i}", "hot", T0 + dt.timedelta(seconds=30), 1.0, 0, 0) for i in range(15)]
    # Amounts a decimal cannot hold: their frames must read NaN, as with doubles.
    rows += [("nan0", "u3", T0 + dt.timedelta(days=5), float("nan"), 0, 0),
             ("inf0", "hot", T0 + dt.timedelta(days=40), float("inf"), 0, 0)]
    df = payments(spark, rows).repartition(5)
    want = by_id(naive(df))
    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b) or math.isinf(a) or math.isinf(b):
            return (math.isnan(a) or math.isinf(a)) and (math.isnan(b) or math.isinf(b))
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)

    for busy in (0, 100, 10_000):  # all cards are cut into buckets, the hot one alone, or none
        got = by_id(detect_all(df, RiskConfig(bucket_seconds=bucket_seconds, busy_card_payments=busy)))
        assert set(got) == set(want)
        for tid, w in want.items():
            g = got[tid]
            assert g["prev_transaction_id"] == w["prev_transaction_id"], tid
            assert g["txn_count_60s"] == w["txn_count_60s"], tid
            assert g["txn_count_30d"] == w["txn_count_30d"], tid
            assert same(g["amount_sum_60s"], w["amount_sum_60s"]), tid
            assert same(g["_avg_30d"], w["avg_30d"]) and same(g["_std_30d"], w["std_30d"]), tid


def test_payments_of_quiet_cards_are_moved_once(spark):
    rows = [(f"q{i}", f"u{i % 3}", T0 + dt.timedelta(hours=i), 5.0, 0, 0) for i in range(30)]
    base = _with_time(payments(spark, rows), "user_id", RiskConfig(busy_card_payments=10))
    assert base.where("_b is not null").isEmpty()
    assert base.count() == 30
    assert _with_time(payments(spark, rows), "user_id", RiskConfig(busy_card_payments=9)).where("_b is null").isEmpty()


@pytest.mark.parametrize("amount", [3.3337, 0.1234567, 13.00004])
def test_a_flat_history_never_flags_drift(spark, amount):
    rows = [(f"f{i}", "u1", T0 + dt.timedelta(hours=i), amount, 0, 0) for i in range(6)]
    rows.append(("last", "u1", T0 + dt.timedelta(hours=9), 900.0, 0, 0))
    got = by_id(detect_all(payments(spark, rows)))["last"]
    assert got["_std_30d"] == 0 and got["z_score"] is None and not got["flag_behavioral_drift"]


def test_deviation_of_amounts_with_five_decimals(spark):
    amounts = [1.00001, 1.00003, 1.00001, 1.00003, 1.00001, 1.00003]  # mean 1.00002, deviation 0.00001
    rows = [(f"f{i}", "u1", T0 + dt.timedelta(hours=i), a, 0, 0) for i, a in enumerate([*amounts, 1.00004])]
    got = by_id(detect_all(payments(spark, rows)))["f6"]
    assert math.isclose(got["_std_30d"], 0.00001, rel_tol=1e-9) and got["z_score"] == 2.0


def test_plan_has_no_python_and_no_card_wide_window(spark):
    df = payments(spark, [("a0", "u1", 0, 1, 0, 0)])
    plan = detect_all(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    keys = [re.sub(r"#\d+L?", "", e).split(", ")[:-1] for e in exchanges]
    # Payments are exchanged by card and time bucket; by card alone only the bucket summary.
    assert ["user_id", "_pb"] in keys


def test_out_of_range_amounts_do_not_fail_the_job(spark):
    """Made-up extreme amounts: NaN, infinity and 1e30 make frames NaN, never an error."""
    rows = [(f"h{i}", "u1", 3600 * i, a, 0, 0) for i, a in enumerate([9, 11, 9, 11, 9, 11])]
    rows += [("big", "u1", 3600 * 6, 1e30, 0, 0), ("after", "u1", 3600 * 7, 10, 0, 0)]
    r = by_id(detect_all(payments(spark, rows)))
    assert math.isnan(r["after"]["rolling_avg_30d"]) and r["after"]["txn_count_30d"] == 7
    assert r["h5"]["rolling_avg_30d"] == 9.8


def test_stored_detectors_hold_only_columns_of_result_tables(spark):
    stored = stored_detectors(payments(spark, [("a0", "u1", 0, 1, 0, 0)]))
    listed = schemas.STAGED_COLUMNS + schemas.TRAVEL_COLUMNS + schemas.VELOCITY_COLUMNS + schemas.DRIFT_COLUMNS + schemas.SIGNAL_COLUMNS
    assert set(stored.columns) <= set(listed) and stored.count() == 1
