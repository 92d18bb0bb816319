"""The stream scorer: restart, replay and late files end in the batch tables.

Card ids, merchants and places are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.operators import detectors, scoring
from fraudlens.plans.batch import risk_tables
from fraudlens.sources.staging import stage_payments
from fraudlens.streaming import ScoreUpdater, current_alerts, current_scores, start_scoring_stream

from compare import assert_same_rows


def made_up_log(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2025, 2, 1)
    rows = []
    for i in range(400):
        card = f"card-{rnd.randint(0, 5)}"
        t = t0 + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 40 * 86400), rnd.randint(0, 300)]))
        amount = round(rnd.uniform(1, 300), 2) if i % 37 else 5000.0
        lat, lon = (rnd.uniform(-50, 50), rnd.uniform(-150, 150)) if i % 5 == 0 else (10.0, 20.0)
        arrived = t + dt.timedelta(minutes=rnd.randint(1, 30) if i % 9 else 60 * 24 * rnd.randint(1, 20))
        rows.append((f"id-{i:04d}", card, t, amount, "Shop", "Retail", "Testville", "QQ", lat, lon, bool(i % 7 == 0), None, arrived))
    # a repeated delivery and a row without amount
    rows.append(rows[3][:12] + (rows[3][12] + dt.timedelta(days=2),))
    rows.append(("id-bad", "card-1", t0, None, "Shop", "Retail", "Testville", "QQ", 1.0, 1.0, False, None, t0))
    return spark.createDataFrame(rows, schemas.RAW_PAYMENTS)


def land(raw, folder, lo, hi):
    """Write the rows with arrival rank in [lo, hi) as their own files."""
    raw.filter((F.col("_rank") >= lo) & (F.col("_rank") < hi)).drop("_rank").repartition(2).write.mode("append").parquet(folder)


def test_stream_restart_and_replay_equal_batch(spark, scratch):
    raw = made_up_log(spark)
    ranked = raw.withColumn("_rank", F.percent_rank().over(Window.orderBy("ingested_at")))
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    landing, state, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    land(ranked, landing, 0.0, 0.5)
    q = start_scoring_stream(spark, landing, state, ckpt, files_per_batch=1)
    q.awaitTermination()
    assert q.exception() is None
    land(ranked, landing, 0.5, 1.01)
    q = start_scoring_stream(spark, landing, state, ckpt, files_per_batch=1)
    q.awaitTermination()
    assert q.exception() is None

    staged = stage_payments(raw).staged
    t = risk_tables(staged, spark.createDataFrame([], schemas.CARDHOLDERS))
    assert_same_rows(current_scores(spark, state).toPandas(), t.scores.toPandas())
    assert_same_rows(current_alerts(spark, state).toPandas(), t.alerts.toPandas())

    # Replaying an applied micro-batch changes nothing.
    before = current_scores(spark, state).toPandas()
    ScoreUpdater(state)(raw, 0)
    assert_same_rows(current_scores(spark, state).toPandas(), before)


def test_complete_copy_of_a_rejected_payment_is_a_repeat(spark, scratch):
    """Made-up payments: one comes without an amount first, then whole; a batch build rejects it."""
    t0 = dt.datetime(2025, 3, 3, 8, 0, 0)
    def row(i, amount, minute):
        return (i, "card-9", t0, amount, "Shop", "Retail", "Testville", "QQ", 0.0, 0.0, False, None, t0 + dt.timedelta(minutes=minute))
    batches = [[row("x", None, 1)], [row("x", 5.0, 2), row("y", 6.0, 2)]]
    state = os.path.join(scratch, f"rejected-{uuid.uuid4().hex[:8]}")
    for k, rows in enumerate(batches):
        ScoreUpdater(state)(spark.createDataFrame(rows, schemas.RAW_PAYMENTS), k)
    staged = stage_payments(spark.createDataFrame(sum(batches, []), schemas.RAW_PAYMENTS)).staged
    ids = [r[0] for r in staged.select("transaction_id").collect()]
    assert [r[0] for r in current_scores(spark, state).select("transaction_id").collect()] == ids == ["y"]


def test_late_file_updates_later_rows(spark, scratch):
    """A payment arriving after later ones enters their windows and flags."""
    t0 = dt.datetime(2025, 3, 3, 8, 0, 0)
    base = [(f"b{i}", "card-9", t0 + dt.timedelta(seconds=i), 1.0, "Shop", "Retail", "Testville", "QQ", 0.0, 0.0, False, None,
             t0 + dt.timedelta(minutes=1)) for i in range(10)]
    late, on_time = base[:1], base[1:]
    late = [r[:12] + (t0 + dt.timedelta(days=1),) for r in late]
    root = os.path.join(scratch, f"late-{uuid.uuid4().hex[:8]}")
    upd = ScoreUpdater(f"{root}/state")
    upd(spark.createDataFrame(on_time, schemas.RAW_PAYMENTS), 0)
    assert current_scores(spark, f"{root}/state").filter("flag_velocity_spike").count() == 0
    upd(spark.createDataFrame(late, schemas.RAW_PAYMENTS), 1)
    flagged = current_scores(spark, f"{root}/state").filter("flag_velocity_spike").select("transaction_id").collect()
    assert [r[0] for r in flagged] == ["b9"]
    batch = detectors.detect_all(stage_payments(spark.createDataFrame(base, schemas.RAW_PAYMENTS)).staged)
    assert_same_rows(
        current_scores(spark, f"{root}/state").toPandas(),
        scoring.risk_scores(scoring.signals_from_detectors(batch)).toPandas(),
    )
