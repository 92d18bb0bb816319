"""Late payments brought into stored tables leave them as a full build would."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens import jobs, schemas
from fraudlens.operators import detectors, scoring
from fraudlens.plans import incremental, repair
from fraudlens.plans.workspace import stored


@pytest.fixture(scope="module")
def parts(spark, data_root):
    raw = jobs._raw(spark, f"{data_root}/odd")
    staged = stored(jobs._staged(spark, f"{data_root}/odd"), "staged")
    ids = incremental.late_arrivals(raw).select("transaction_id")
    # More late payments than the table has, the last of some cards and whole cards among them.
    some = staged.where(F.pmod(F.xxhash64("transaction_id"), F.lit(23)) == 0).select("transaction_id")
    late = stored(staged.join(ids.union(some).distinct(), "transaction_id", "left_semi"), "late")
    return staged, late


def same(a, b):
    a, b = (x.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in b.dtypes]) for x in (a, b))
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_repair_in_portions_equals_a_full_build(spark, parts, tmp_path):
    staged, late = parts
    store = str(tmp_path / "tables")
    repair.store_results(staged.join(late, "transaction_id", "left_anti"), store)
    before = stored(repair.read_table(spark, store, "risk_scores"), "before")
    first = F.pmod(F.xxhash64("transaction_id", "user_id"), F.lit(3)) == 0
    reports = [repair.repair_late_payments(spark, store, late.where(part)) for part in (first, ~first)]

    full = stored(detectors.detect_all(staged), "full")
    assert same(repair.read_table(spark, store, "impossible_travel").drop("event_date"), detectors.impossible_travel(staged, detected=full))
    assert same(repair.read_table(spark, store, "velocity_spikes").drop("event_date"), detectors.velocity_spikes(staged, detected=full))
    assert same(repair.read_table(spark, store, "behavioral_drift").drop("event_date"), detectors.behavioral_drift(staged, detected=full))
    scores = scoring.risk_scores(scoring.signals_from_detectors(full))
    assert same(repair.read_table(spark, store, "risk_scores").drop("event_date"), scores)

    listed = [r for report in reports for r in report.collect()]
    assert {r.transaction_id for r in listed if r.is_late} == {r.transaction_id for r in late.collect()}
    changed = before.join(scores.select("transaction_id", *[F.col(f).alias(f"new_{f}") for f in scoring.FLAGS]), "transaction_id")
    changed = changed.where(" or ".join(f"{f} != new_{f}" for f in scoring.FLAGS))
    assert {r.transaction_id for r in changed.collect()} <= {r.transaction_id for r in listed if not r.is_late}
    assert repair.repair_late_payments(spark, store, late).count() == 0


def test_a_repair_writes_only_what_changes(spark, tmp_path):
    """Made-up payments of two cards, on the same days; one of the first card's comes late."""
    def payment(card, day):
        at = dt.datetime(2025, 3, 1) + dt.timedelta(days=day)
        values = {"transaction_id": f"{card}-{day}", "user_id": card, "transaction_timestamp": at, "amount": 5.0 + day, "latitude": 1.0, "longitude": 2.0}
        return tuple(values.get(c) for c in schemas.STAGED_COLUMNS)
    table = lambda rows: spark.createDataFrame(rows, schemas.STAGED_PAYMENTS)
    store = str(tmp_path / "tables")
    repair.store_results(table([payment(card, day) for card in "ab" for day in (0, 9, 11, 60)]), store)
    repair.repair_late_payments(spark, store, table([payment("a", 10)]))
    written = spark.read.parquet(repair.stored_versions(spark, store)[-1])
    assert sorted(r.transaction_id for r in written.collect()) == ["a-10", "a-11"]
    assert repair.read_results(spark, store).count() == 9
