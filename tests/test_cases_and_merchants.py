"""Queries over cards, merchants and decisions, each against a plain loop over the same rows.

All ids, names and decisions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens import jobs, schemas
from fraudlens.config import DEFAULT_CONFIG
from fraudlens.operators import cases, detectors, evaluation, merchants, rollups
from fraudlens.operators.asof import as_of
from fraudlens.operators.graph import smallest_reachable

T0 = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)


def payments(spark, rows):
    """Staged payments from dictionaries; what a row leaves out is filled in."""
    usual = {"user_id": "u", "amount": 10.0, "merchant_name": "m", "city": "c", "latitude": 1.0, "longitude": 1.0}
    full = [{f.name: (usual | r | {"transaction_id": r.get("transaction_id", f"t{k:04}")}).get(f.name) for f in schemas.STAGED_PAYMENTS.fields}
            for k, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.values()) for r in full], schemas.STAGED_PAYMENTS), full


def test_as_of_equals_a_loop_over_all_events(spark):
    rng = random.Random(1)
    events = [(rng.choice("ab"), rng.randrange(60), rng.randrange(9)) for _ in range(80)] + [(None, 1, 1), ("a", None, 1)]
    asked = [(k, rng.choice(["a", "b", "c", None]), rng.randrange(70)) for k in range(60)]
    found = as_of(spark.createDataFrame(asked, "n int, k string, at long"), spark.createDataFrame(events, "k string, t long, v int"), "k", "at", "t",
                  {"total": ("sum", F.col("v")), "top": ("max", F.col("v")), "low": ("min", F.col("v"))}, slice_us=7)
    for n, key, at, total, top, low in found.collect():
        past = [v for k, t, v in events if k is not None and k == key and t is not None and t <= at]
        assert (total, top, low) == ((sum(past), max(past), min(past)) if past else (None, None, None)), n
    assert found.count() == len(asked)


def _roots(edges):
    parent = {}
    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(f"{rng.randrange(90):02}", f"{rng.randrange(90):02}") for _ in range(70)] + [(f"p{k:02}", f"p{k + 1:02}") for k in range(40)]
    rows = spark.createDataFrame([*edges, ("x", None), ("y", "y")], "a string, b string")
    assert {r.node: r.root for r in smallest_reachable(rows).collect()} == {k: v for k, v in _roots([e for e in edges if e[0] != e[1]]).items()}
    assert smallest_reachable(rows.limit(0)).count() == 0


def test_rings_link_cards_with_frauds_at_one_place(spark):
    rng = random.Random(3)
    rows, _ = payments(spark, made := [
        {"user_id": f"u{rng.randrange(25):02}", "transaction_timestamp": T0 + dt.timedelta(minutes=rng.randrange(3000)), "amount": float(rng.randrange(90)),
         "merchant_name": rng.choice(["Shop", " shop", "Café  X", None, " "]), "city": rng.choice(["A", "a", None]), "is_fraud": rng.choice([True, True, False, None])}
        for _ in range(160)
    ])
    frauds = [r for r in made if r["is_fraud"]]
    key = lambda r: (" ".join((r["merchant_name"] or "").lower().split()), r["city"])
    near = [(a["user_id"], b["user_id"]) for a, b in itertools.combinations(frauds, 2)
            if key(a) == key(b) and all(key(a)) and abs(a["transaction_timestamp"] - b["transaction_timestamp"]) <= HOUR]
    roots = _roots(near)
    cards = {r["user_id"] for r in frauds}
    ring = {u: roots.get(u, u) for u in cards}
    expected = {(u, ring[u], sum(ring[v] == ring[u] for v in cards), sum(r["user_id"] == u for r in frauds), sum(r["amount"] for r in frauds if r["user_id"] == u)) for u in cards}
    assert {tuple(r) for r in cases.fraud_rings(rows).collect()} == expected


def test_tests_of_cards_and_the_spending_after_them(spark):
    rng = random.Random(4)
    rows, made = payments(spark, [
        {"user_id": rng.choice(["hot", "hot", "u1", "u2"]), "transaction_timestamp": T0 + dt.timedelta(minutes=20 * rng.randrange(900)),
         "amount": rng.choice([1.0, 2.0, 0.5, 1.5, 2.01, 0.0, 500.0, 900.25])} for _ in range(900)
    ])
    expected = set()
    for user in ("hot", "u1", "u2"):
        own = sorted((r for r in made if r["user_id"] == user), key=lambda r: (r["transaction_timestamp"], r["transaction_id"]))
        series = []
        for before, r in zip([None, *own], own):
            if 0 < r["amount"] <= 2:
                if series and series[-1][-1] is before and r["transaction_timestamp"] - before["transaction_timestamp"] <= HOUR:
                    series[-1].append(r)
                else:
                    series.append([r])
        for s in series:
            if len(s) >= 3:
                end = s[-1]["transaction_timestamp"]
                large = [r for r in own if r["amount"] >= 500 and end < r["transaction_timestamp"] <= end + 24 * HOUR]
                expected.add((user, s[0]["transaction_id"], s[0]["transaction_timestamp"], end, len(s), len(large), sum(r["amount"] for r in large), large[0]["transaction_id"] if large else None))
    assert len(expected) > 5
    assert {tuple(r) for r in cases.probe_then_spend(rows).collect()} == expected


def test_decisions_see_only_what_came_before(spark):
    rng = random.Random(5)
    at = lambda days: T0 + dt.timedelta(hours=12 * rng.randrange(days * 2))
    rows, made = payments(spark, [{"user_id": rng.choice(["hot", "u1", "u2"]), "transaction_timestamp": at(90)} for _ in range(60)])
    alerts = [(r["user_id"], r["transaction_id"], r["transaction_timestamp"], rng.choice([25, 35, 40, 60, 65, 75, 100])) for r in made[:40]]
    log = [(k, rng.choice([f"t{rng.randrange(60):04}", "gone"]), rng.choice(["CONFIRMED_FRAUD", " confirmed_fraud", "NEW", "FALSE_POSITIVE", "?", None]), at(120), "AN-1") for k in range(150)]
    user = {r["transaction_id"]: r["user_id"] for r in made}
    known = {"NEW", "FALSE_POSITIVE", "CONFIRMED_FRAUD"}
    expected = {}
    for seq, tid, status, when, _ in log:
        own = [a for a in alerts if a[0] == user.get(tid) and a[2] <= when]
        recent = [a for a in own if a[2] >= when - dt.timedelta(days=30)]
        last = max(own, key=lambda a: (a[2], a[1]), default=(None,) * 4)
        held = {}
        for s, t, d, w, _ in sorted(log, key=lambda r: r[0]):
            if w < when and d and d.strip().upper() in known:
                held[t] = d.strip().upper()
        confirmed = sum(held.get(t) == "CONFIRMED_FRAUD" for t, u in user.items() if t != tid and u == user.get(tid))
        status = status.strip().upper() if status and status.strip().upper() in known else None
        expected[seq] = (tid, when, status, user.get(tid), last[1], last[2], len(recent), max((a[3] for a in recent), default=0), confirmed)
    alerts = spark.createDataFrame(alerts, "user_id string, transaction_id string, transaction_timestamp timestamp_ntz, risk_score int")
    found = cases.decision_context(spark.createDataFrame(log, schemas.DISPOSITIONS), rows, alerts)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_aliases_equal_a_comparison_of_all_names(spark):
    rng = random.Random(6)
    names = {"".join(rng.choice("abcde é") for _ in range(rng.randint(1, 40))).strip() for _ in range(15)} - {""}
    for name in sorted(names):
        for _ in range(8):
            letters = list(name)
            for _ in range(rng.randint(1, 6)):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randint(0, 1)] = [rng.choice("abcde")] * rng.randint(0, 1)
            names.add("".join(letters))
    names = {" ".join(n.split()) for n in names} - {""}
    rows, _ = payments(spark, [{"merchant_name": f" {n.upper()}", "transaction_timestamp": T0} for n in names] + [{"merchant_name": None, "transaction_timestamp": T0}])
    expected = {(a, b, e, 1 - e / max(len(a), len(b)), 1, 1) for a, b in itertools.combinations(sorted(names), 2)
                for e in [_edits(a, b)] if 20 * e <= 3 * max(len(a), len(b))}
    assert len(expected) > 50
    assert {tuple(r) for r in merchants.merchant_aliases(rows).collect()} == expected


def test_aliases_of_long_names_equal_a_comparison_of_all(spark):
    rng = random.Random(9)
    words = ["harbor", "amber", "goods", "kitchen", "zephyr", "élan", "labs", "st"]
    names = {" ".join(rng.choice(words) for _ in range(n)) for n in (20, 23, 24, 25, 28, 34)}
    for name in sorted(names):
        for edits in (2, 12, 18, 22, 27):
            letters = list(name)
            for _ in range(edits):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randint(0, 1)] = [rng.choice("abcdeŁ").lower()] * rng.randint(0, 1)
            names.add(" ".join("".join(letters).split()))
    rows, _ = payments(spark, [{"merchant_name": n, "transaction_timestamp": T0} for n in names])
    expected = {(a, b, e, 1 - e / max(len(a), len(b)), 1, 1) for a, b in itertools.combinations(sorted(names), 2)
                for e in [_edits(a, b)] if 20 * e <= 3 * max(len(a), len(b))}
    sizes = [len(n) > merchants.LONG for n in names]
    assert len(expected) > 30 and any(sizes) and not all(sizes)
    assert {tuple(r) for r in merchants.merchant_aliases(rows).collect()} == expected


def test_unlike_long_names_are_told_apart_by_few_pieces():
    rng = np.random.default_rng(3)
    texts = rng.integers(97, 123, (600, 50))
    name = np.delete(texts[:, 7], rng.choice(600, 40, replace=False))
    sizes = np.full(50, 600)
    assert merchants.maybe_alike(name, texts, sizes).tolist() == [7]


def test_unusual_days_equal_a_series_with_zeros(spark):
    rng = random.Random(7)
    made = [{"merchant_name": "Shop", "transaction_timestamp": T0 + dt.timedelta(days=d)} for d in range(100) for _ in range(rng.choice([0, 2, 3, 3]) + 30 * (d in (70, 80)))]
    made += [{"merchant_name": "rare", "transaction_timestamp": T0 + dt.timedelta(days=d)} for d in (3, 70, 70, 70, 70, 70)]
    rows, _ = payments(spark, made)
    last, expected = max(r["transaction_timestamp"] for r in made).date(), {}
    for name in ("shop", "rare"):
        counts = defaultdict(int)
        for r in made:
            counts[r["transaction_timestamp"].date()] += r["merchant_name"].lower() == name
        first = min(d for d, n in counts.items() if n)
        for k in range(56, (last - first).days + 1):
            day = first + dt.timedelta(days=k)
            past = [counts[day - dt.timedelta(weeks=w)] for w in range(1, 9)]
            base = statistics.median(past)
            off = (counts[day] - base) / max(1, base**0.5, 1.4826 * statistics.median(abs(p - base) for p in past))
            if abs(off) > 3:
                expected[name, day] = (counts[day], base, pytest.approx(off))
    assert {k[0] for k in expected} == {"shop", "rare"}
    assert {(r[0], r[1]): tuple(r)[2:] for r in merchants.merchant_volume_anomalies(rows).collect()} == expected


def test_joint_thresholds_equal_separate_counts(spark, sf001):
    scores = jobs._shared_tables(spark, sf001).detected
    rows = scores.select("ground_speed_mph", "txn_count_60s", "z_score", "is_fraud").where("is_fraud is not null").toPandas()
    found = evaluation.joint_threshold_search(scores).toPandas()
    assert len(found) == 392 and found["unbeaten"].any()
    for r in found.sample(25, random_state=1).itertuples():
        hit = (rows.ground_speed_mph > r.speed_threshold) | (rows.txn_count_60s >= r.count_threshold) | (rows.z_score.abs() > r.z_threshold)
        fraud = rows.is_fraud.astype(bool)
        assert (r.tp, r.fp, r.fn) == ((hit & fraud).sum(), (hit & ~fraud).sum(), (~hit & fraud).sum())
        better = (found.tp >= r.tp) & (found.fp <= r.fp) & ((found.tp > r.tp) | (found.fp < r.fp))
        assert r.unbeaten == (not better.any())
    assert evaluation.joint_threshold_search(scores.limit(0)).count() == 0


def test_card_counts_merge_over_days(spark, sf001, tmp_path):
    staged = jobs._staged(spark, sf001)
    early = F.col("transaction_timestamp") < F.lit("2025-05-17").cast("timestamp_ntz")
    for part in (staged.where(~early), staged.where(early), staged.where(early)):  # a day summarised again replaces itself
        rollups.store_daily_cards(part, str(tmp_path / "cards"))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rollups.distinct_cards_rollup(spark, str(tmp_path / "cards")).collect()}
    rows = staged.select("user_id", F.trunc("transaction_timestamp", "month").alias("month"), "country", "merchant_category").toPandas()
    groups = defaultdict(list)
    for user, *keys in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
        for level in range(4):
            groups[level, *keys[:level], *[None] * (3 - level)].append(user)
    assert found.keys() == groups.keys()
    for key, users in groups.items():
        exact = len(set(users))
        assert found[key][0] == len(users) and abs(found[key][1] - exact) <= 0.02 * exact, key


def test_detectors_need_only_their_own_frames(spark, sf0001):
    staged = jobs._staged(spark, sf0001)
    whole = detectors.detect_all(staged)
    for one in (detectors.impossible_travel, detectors.velocity_spikes, detectors.behavioral_drift):
        assert one(staged).exceptAll(one(staged, DEFAULT_CONFIG, whole)).count() == 0
