"""Case work: rings of cards, tested cards, and what was known when an analyst decided.

All three follow cards through time without gathering a card's or a merchant's history in
one task: time is cut into slices, and slices are linked by one row each.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.functions.timecols import epoch_micros
from fraudlens.operators.asof import HOUR_US, as_of
from fraudlens.operators.graph import smallest_reachable
from fraudlens.operators.reports import normalized_merchant
from fraudlens.operators.triage import valid_decisions
from fraudlens.plans.workspace import stored

MINUTE_US = 60_000_000
DAY_US = 24 * HOUR_US
CENTS = "decimal(28,6)"


def fraud_rings(staged: DataFrame, minutes: int = 60) -> DataFrame:
    """Cards with frauds, grouped by frauds at the same merchant and city within ``minutes``.

    Frauds of a place are sorted by time, and each is linked to the one before it if that is
    near enough. This connects the same cards as all pairs would. A place's frauds are sorted
    per slice of time, and the last one of a slice is linked to the first of the next.
    """
    reach = minutes * MINUTE_US
    frauds = stored(staged.where("is_fraud").select(
        "user_id", "amount", "city", normalized_merchant().alias("merchant"), epoch_micros("transaction_timestamp").alias("us")
    ), "frauds")
    placed = frauds.where("merchant != '' and city is not null").withColumn("slice", F.floor(F.col("us") / reach))
    here = F.struct("us", "user_id")
    order = Window.partitionBy("merchant", "city", "slice").orderBy("us", "user_id")
    inside = placed.select("us", "user_id", F.lag(here).over(order).alias("before"))
    ends = placed.groupBy("merchant", "city", "slice").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    slices = Window.partitionBy("merchant", "city").orderBy("slice")
    across = ends.select("first.*", F.lag("last").over(slices).alias("before"))
    near = inside.unionByName(across).where(F.col("us") - F.col("before.us") <= reach)
    rings = smallest_reachable(near.select("user_id", F.col("before.user_id").alias("other")))

    cards = frauds.groupBy("user_id").agg(F.count("*").alias("fraud_payments"), F.sum("amount").alias("fraud_amount"))
    cards = cards.join(rings.withColumnRenamed("node", "user_id"), "user_id", "left").withColumn("ring_id", F.coalesce("root", "user_id"))
    sizes = cards.groupBy("ring_id").agg(F.count("*").alias("ring_cards"))
    return cards.join(sizes, "ring_id").select("user_id", "ring_id", "ring_cards", "fraud_payments", "fraud_amount")


def card_tests(staged: DataFrame, largest: float = 2.0, least_probes: int = 3, minutes: int = 60) -> DataFrame:
    """Series of tiny payments that follow each other directly, at most ``minutes`` apart.

    A payment opens a series if it is tiny and the card's payment before it isn't, or is too
    long ago. Counting the openings up to a payment gives the number of its series.
    """
    rows = staged.select("user_id", "transaction_id", "transaction_timestamp", epoch_micros("transaction_timestamp").alias("us"),
                         ((F.col("amount") > 0) & (F.col("amount") <= largest)).alias("tiny"))
    rows = rows.withColumn("slice", F.floor(F.col("us") / HOUR_US))
    here = F.struct("us", "transaction_id", "tiny")
    order = Window.partitionBy("user_id", "slice").orderBy("us", "transaction_id")
    slices = Window.partitionBy("user_id").orderBy("slice")
    last = rows.groupBy("user_id", "slice").agg(F.max(here).alias("last"))
    carried = last.select("user_id", "slice", F.lag("last").over(slices).alias("carried"))
    linked = rows.withColumn("before", F.lag(here).over(order)).join(carried, ["user_id", "slice"])
    linked = linked.withColumn("before", F.coalesce("before", "carried"))
    follows = F.col("before.tiny") & (F.col("us") - F.col("before.us") <= minutes * MINUTE_US)
    tiny = stored(linked.where("tiny").select(
        "user_id", "slice", "us", "transaction_id", "transaction_timestamp", (~F.coalesce(follows, F.lit(False))).cast("int").alias("opens")
    ), "tiny_payments")

    opened = tiny.groupBy("user_id", "slice").agg(F.sum("opens").alias("n"))
    earlier = opened.select("user_id", "slice", F.coalesce(F.sum("n").over(slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    numbered = tiny.withColumn("inside", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    numbered = numbered.join(earlier, ["user_id", "slice"]).withColumn("series", F.col("inside") + F.col("earlier"))
    return numbered.groupBy("user_id", "series").agg(
        F.min(F.struct("us", "transaction_id"))["transaction_id"].alias("first_probe_id"),
        F.min("transaction_timestamp").alias("test_start"),
        F.max("transaction_timestamp").alias("test_end"),
        F.count("*").alias("probes"),
    ).where(F.col("probes") >= least_probes).drop("series")


def probe_then_spend(staged: DataFrame, least_amount: float = 500.0, hours: int = 24) -> DataFrame:
    """Tests of cards with tiny payments, and the large payments in the ``hours`` after each.

    Payments between two moments are the difference of what had been paid by either.
    """
    tests = stored(card_tests(staged), "card_tests").withColumn("_end", epoch_micros("test_end"))
    tests = tests.withColumn("_until", F.col("_end") + hours * HOUR_US).withColumn("_after", -F.col("_end") - 1)
    large = staged.where(F.col("amount") >= least_amount).select(
        "user_id", "transaction_id", "amount", epoch_micros("transaction_timestamp").alias("us")
    ).withColumn("back", -F.col("us"))
    paid = lambda name: {f"{name}_n": ("sum", F.lit(1)), f"{name}_sum": ("sum", F.col("amount").cast(CENTS))}
    seen = as_of(tests, large, "user_id", "_end", "us", paid("_old"))
    seen = as_of(seen, large, "user_id", "_until", "us", paid("_all"))
    # The first large payment after a test is the last one before it when time runs backwards.
    seen = as_of(seen, large, "user_id", "_after", "back", {"_next": ("min", F.struct("us", "transaction_id"))})
    between = lambda what: F.coalesce(F.col(f"_all_{what}"), F.lit(0)) - F.coalesce(F.col(f"_old_{what}"), F.lit(0))
    return seen.select(
        "user_id", "first_probe_id", "test_start", "test_end", "probes",
        between("n").cast("long").alias("large_payments"),
        between("sum").cast("double").alias("large_amount"),
        F.when(F.col("_next.us") <= F.col("_until"), F.col("_next.transaction_id")).alias("first_large_id"),
    )


def decision_context(decisions: DataFrame, staged: DataFrame, alerts: DataFrame, config: RiskConfig = DEFAULT_CONFIG, days: int = 30) -> DataFrame:
    """Each analyst decision with the card's risk state at that moment.

    Later payments and decisions never change a row. A score is a sum of the detectors'
    weights, so the largest one of the last ``days`` is found from the last alert of each
    possible score.
    """
    cards = staged.select("transaction_id", "user_id")
    status = valid_decisions(decisions).select("decision_seq", F.col("disposition").alias("status"))
    made = decisions.join(status, "decision_seq", "left").join(cards, "transaction_id", "left").select(
        "decision_seq", "transaction_id", "decided_at", F.col("status").alias("disposition"), "user_id",
        epoch_micros("decided_at").alias("_at"),
    ).withColumn("_before", F.col("_at") - 1).withColumn("_from", F.col("_at") - days * DAY_US)
    made = made.withColumn("_earlier", F.col("_from") - 1)

    scores = sorted({min(100, sum(w for w, on in zip(config.weights, flags) if on)) for flags in product((0, 1), repeat=3)} - {0})
    alerts = alerts.select("user_id", "transaction_id", "transaction_timestamp", "risk_score", epoch_micros("transaction_timestamp").alias("us"))
    found = {"_n": ("sum", F.lit(1)), "_last": ("max", F.struct("us", "transaction_id", "transaction_timestamp"))}
    found |= {f"_score_{s}": ("max", F.when(F.col("risk_score") == s, F.col("us"))) for s in scores}
    made = as_of(made, alerts, "user_id", "_at", "us", found)
    made = as_of(made, alerts, "user_id", "_earlier", "us", {"_old": ("sum", F.lit(1))})

    # When a payment becomes a confirmed fraud and when it stops being one.
    by_time = Window.partitionBy("transaction_id").orderBy("decided_at")
    states = valid_decisions(decisions).groupBy("transaction_id", "decided_at").agg(F.max(F.struct("decision_seq", "disposition")).alias("d"))
    states = states.withColumn("d", F.max("d").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("confirmed", (F.col("d.disposition") == "CONFIRMED_FRAUD").cast("int"))
    states = states.withColumn("change", F.col("confirmed") - F.coalesce(F.lag("confirmed").over(by_time), F.lit(0)))
    changes = states.where("change != 0").join(cards, "transaction_id").withColumn("us", epoch_micros("decided_at"))
    made = as_of(made, changes, "user_id", "_before", "us", {"_confirmed": ("sum", F.col("change"))})
    made = as_of(made, changes, "transaction_id", "_before", "us", {"_own": ("sum", F.col("change"))})

    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    recent = [F.when(F.col(f"_score_{s}") >= F.col("_from"), s) for s in scores]
    return made.select(
        "decision_seq", "transaction_id", "decided_at", "disposition", "user_id",
        F.col("_last.transaction_id").alias("last_alert_id"),
        F.col("_last.transaction_timestamp").alias("last_alert_at"),
        (number("_n") - number("_old")).cast("long").alias("alerts_30d"),
        F.greatest(F.lit(0), *recent).cast("int").alias("max_risk_score_30d"),
        F.when(F.col("user_id").isNull(), 0).otherwise(number("_confirmed") - number("_own")).cast("long").alias("confirmed_before"),
    )
