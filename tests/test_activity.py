"""Hourly spend from a stream: batch sizes, restarts and late copies don't change it.

Cards, shops and places are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fraudlens import schemas
from fraudlens.streaming import card_activity, late_rows, start_activity_streams
from fraudlens.streaming.activity import PARTS

DAY = dt.timedelta(days=1)


def deliveries():
    rnd, start, rows = random.Random(5), dt.datetime(2025, 3, 1), []
    for i in range(150):
        time = start + dt.timedelta(minutes=rnd.randint(0, 4 * 1440))
        amount = None if i % 17 == 0 else round(rnd.uniform(-5, 90), 2)
        delays = [rnd.choice([dt.timedelta(minutes=rnd.randint(1, 90)), DAY, DAY + dt.timedelta(microseconds=1)])]
        delays += [delays[0] + dt.timedelta(hours=rnd.randint(0, 40))] if i % 4 == 0 else []
        for n, delay in enumerate(delays):
            # a later copy may be complete where the first was not; the first still decides
            value = 7.0 if n and amount is None and delay > delays[0] else amount
            rows.append((f"id-{i}", f"card-{i % 3}", time, value, "Shop", "Retail", "Testville", "QQ", 1.0, 2.0, False, None, time + delay))
    rows.append(("id-ahead", "card-0", dt.datetime(2090, 1, 1), 3.0, "Shop", "Retail", "Testville", "QQ", 1.0, 2.0, False, None, start))
    return sorted(rows, key=lambda r: r[12])


def expected(rows):
    first, hours = {}, {}
    for r in rows:
        first.setdefault(r[0], r)
    for r in first.values():
        if r[3] is not None and r[12] - r[2] <= DAY:
            hours.setdefault((r[1], r[2].replace(minute=0, second=0)), []).append(r[3])
    return {k: (len(v), pytest.approx(sum(v)), max(v)) for k, v in hours.items()}


@pytest.mark.parametrize("cuts", [(), (60, 61, 120)])
def test_hourly_spend_from_a_stream(spark, tmp_path, cuts):
    rows, folders = deliveries(), [str(tmp_path / n) for n in ("landing", "state", "checkpoint")]
    for a, b in zip((0, *cuts), (*cuts, len(rows))):  # the streams start anew for every part
        spark.createDataFrame(rows[a:b], schemas.RAW_PAYMENTS).coalesce(1).write.mode("append").parquet(folders[0])
        for query in start_activity_streams(spark, *folders):
            query.awaitTermination()
    found = {(r.user_id, r.hour_start): (r.payments, r.total_amount, r.largest_amount) for r in card_activity(spark, folders[1]).collect()}
    assert found == expected(rows)
    late = late_rows(spark, folders[1]).select("transaction_id", "ingested_at").collect()
    assert sorted(map(tuple, late)) == sorted((r[0], r[12]) for r in rows if r[12] - r[2] > DAY)


def test_state_follows_days_not_cards(spark, tmp_path):
    """One call of Python per part of a day, however many cards pay."""
    time = dt.datetime(2025, 3, 1, 12)
    rows = [(f"id-{i}", f"card-{i}", time, 1.0, "Shop", "Retail", "Testville", "QQ", 1.0, 2.0, False, None, time) for i in range(200)]
    folders = [str(tmp_path / n) for n in ("landing", "state", "checkpoint")]
    spark.createDataFrame(rows, schemas.RAW_PAYMENTS).coalesce(1).write.parquet(folders[0])
    hours, late = start_activity_streams(spark, *folders)
    hours.awaitTermination()
    late.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in hours.recentProgress if p.stateOperators) <= PARTS
    assert card_activity(spark, folders[1]).count() == 200
