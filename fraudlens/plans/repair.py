"""Stored detector and score tables, and their repair when payments arrive late.

A late payment changes more than itself: it enters the baselines and bursts of the card's
payments in the following 30 days, and becomes the previous payment of the next one. The
repair computes the card's payments since then anew, from the stored tables alone. Stored
rows also name each payment's previous one, so older ones are read only for cards without
any payment in the time that matters.

The detector and score tables are columns of one stored table, so they never disagree. A
repair adds a version with the new and the changed rows; what didn't change is neither moved
nor written again. Readers take each payment's newest row. A version counts once it is
completely written, so a repair that stopped before has changed nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.operators import detectors, scoring
from fraudlens.operators.groups import split_by_key
from fraudlens.plans.workspace import finished, stored

#: Columns of the stored table, by result table.
TABLES = {
    "impossible_travel": schemas.TRAVEL_COLUMNS,
    "velocity_spikes": schemas.VELOCITY_COLUMNS,
    "behavioral_drift": schemas.DRIFT_COLUMNS,
    "risk_scores": schemas.SCORE_COLUMNS,
}
REPAIRED = ["transaction_id", "user_id", "transaction_timestamp", "is_late", "previous_risk_score", *scoring.FLAGS, "risk_score", "risk_tier"]


def stored_versions(spark: SparkSession, store_dir: str) -> list[str]:
    """Folders of the stored table: its last full build and the repairs since then."""
    numbered = {tuple(int(part.rpartition("=")[2]) for part in path.split("/")[-2:]): path
                for path in finished(spark, f"{store_dir}/build=*/version=*")}
    return [path for (build, _), path in sorted(numbered.items()) if build == max(numbered)[0]]


def _all_versions(spark: SparkSession, store_dir: str) -> DataFrame:
    folders = stored_versions(spark, store_dir)
    return spark.read.option("basePath", folders[0].rpartition("/")[0]).parquet(*folders)


def _newest(rows: DataFrame, versions: list[str]) -> DataFrame:
    """Each payment's newest row. Only payments that a repair changed are shuffled to find it."""
    if len(versions) == 1:
        return rows
    changed = rows.where("previous_risk_score is not null")
    several, single = split_by_key(rows, changed, "transaction_id")
    last = F.max("version").over(Window.partitionBy("transaction_id"))
    return single.unionByName(several.withColumn("_last", last).where("version = _last").drop("_last"))


def read_results(spark: SparkSession, store_dir: str) -> DataFrame:
    """The columns of all result tables, one row per payment."""
    return _newest(_all_versions(spark, store_dir), stored_versions(spark, store_dir))


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A result table with the column ``event_date``."""
    return read_results(spark, store_dir).select(*TABLES[name], F.to_date("transaction_timestamp").alias("event_date"))


def _write(rows: DataFrame, folder: str) -> None:
    """Write a version, in order of time within each file, so that readers of some days skip most of it."""
    rows.sortWithinPartitions("transaction_timestamp").write.mode("overwrite").option("compression", "zstd").parquet(folder)


def _results(payments: DataFrame, config: RiskConfig, kept: tuple[str, ...] = ()) -> DataFrame:
    """All columns of the stored tables, from one pass of the detectors, and those of ``payments`` to be ``kept``."""
    detected = detectors.detect_all(payments, config)
    signals = detected.withColumn("labeled_fraud", F.col("is_fraud")).withColumn("labeled_fraud_type", F.col("fraud_type"))
    scored = scoring.score_columns(signals, config.weights, config.cutoffs)
    return scored.select(*dict.fromkeys(c for columns in TABLES.values() for c in columns), *kept)


def store_results(staged: DataFrame, store_dir: str, config: RiskConfig = DEFAULT_CONFIG) -> None:
    """Store the detector and score tables of staged payments, in place of any stored before."""
    results = _results(staged.select(*schemas.STAGED_COLUMNS), config)
    before = stored_versions(staged.sparkSession, store_dir)
    build = int(before[0].split("/")[-2].rpartition("=")[2]) + 1 if before else 0
    first = results.withColumns({"previous_risk_score": F.lit(None).cast("int"), "flags_changed": F.lit(False)})
    _write(first, f"{store_dir}/build={build}/version=0")


def _as_staged(table: DataFrame, *more: str) -> DataFrame:
    return table.select(*schemas.STAGED_COLUMNS, *more)


def _last_before(travel: DataFrame, lower: Column, older: DataFrame, cards: DataFrame) -> DataFrame:
    """Each card's last payment before the slice from ``lower`` on, which ``travel`` holds, as a staged row.

    The first payment in the slice names it. Only cards without a payment there are looked
    up among ``older`` ones.
    """
    first = travel.where(F.coalesce(F.col("prev_timestamp") < lower, F.lit(True)))
    named = {"transaction_id": "prev_transaction_id", "transaction_timestamp": "prev_timestamp", "city": "prev_city",
             "latitude": "prev_latitude", "longitude": "prev_longitude"}
    kinds = {f.name: f.dataType for f in schemas.STAGED_PAYMENTS.fields}
    # These rows only serve as previous payments, too old for any window, so the rest may be null.
    links = first.where("prev_transaction_id is not null").select(*[
        F.col("user_id") if c == "user_id" else F.col(named[c]).alias(c) if c in named else F.lit(None).cast(kinds[c]).alias(c)
        for c in schemas.STAGED_COLUMNS
    ])
    absent = cards.join(first, "user_id", "left_anti")
    older, _ = split_by_key(older, absent, "user_id")
    rest = [c for c in schemas.STAGED_COLUMNS if c not in ("user_id", "transaction_timestamp", "transaction_id")]
    found = older.groupBy("user_id").agg(
        F.max(F.struct("transaction_timestamp", "transaction_id", *rest)).alias("p")
    ).join(absent, "user_id", "left_semi")
    return links.unionByName(found.select("user_id", "p.*"))


def repair_late_payments(spark: SparkSession, store_dir: str, late: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add late payments to the stored tables and correct every stored row they change.

    Returns one row per payment added and per stored payment whose flags changed, with its
    score before. Payments that are stored already are ignored, so repeating a repair changes
    nothing. A repair that stopped before its end is done anew by the next one. Afterwards
    the tables equal a full build, whatever the portions in which late payments were added.
    """
    versions, table = stored_versions(spark, store_dir), _all_versions(spark, store_dir)
    time = F.col("transaction_timestamp")
    instant = lambda t: F.lit(t and t.isoformat(" ")).cast("timestamp_ntz")
    added = late.select(*schemas.STAGED_COLUMNS)
    known = table.where(time.between(*map(instant, added.agg(F.min(time), F.max(time)).first()))).select("transaction_id")
    hashed = F.xxhash64("transaction_id").alias("id")
    if not added.select(hashed).join(known.select(hashed), "id", "left_semi").isEmpty():
        added = stored(added.join(known, "transaction_id", "left_anti").select(*schemas.STAGED_COLUMNS), "new_payments")
    earliest = added.agg(F.min("transaction_timestamp")).first()[0]
    if earliest is None:
        columns = {f.name: f.dataType.simpleString() for f in table.schema.fields} | {"is_late": "boolean", "previous_risk_score": "int"}
        return spark.createDataFrame([], ", ".join(f"{c} {columns[c]}" for c in REPAIRED))

    cards = added.select("user_id").distinct()
    reach = dt.timedelta(microseconds=config.baseline_us + config.velocity_us)
    lower = instant(earliest - reach)
    context, _ = split_by_key(_newest(table.where(time >= lower), versions), cards, "user_id")
    older = _as_staged(table.where(time < lower))  # all versions of a payment are alike in these columns
    oldest = _last_before(context, lower, older, cards)

    # Stored payments bring along what was known of them. A frame that a late payment enters counts more payments.
    before = {f"old_{c}": F.col(c) for c in ("txn_count_60s", "txn_count_30d", *scoring.FLAGS)}
    before |= {"old_prev": F.xxhash64("prev_transaction_id"), "previous_risk_score": F.col("risk_score")}
    stored_ones = _as_staged(context.withColumns(before), *before)
    # Payments before the earliest late one are only history to others, which takes few columns.
    described = ["merchant_name", "merchant_category", "country", "is_fraud", "fraud_type", *before]
    stored_ones = stored_ones.withColumns({c: F.when(time >= instant(earliest), F.col(c)) for c in described})
    payments = stored_ones.unionByName(oldest.unionByName(added), allowMissingColumns=True)
    results = _results(payments, config, tuple(before)).where(time >= instant(earliest))
    differs = lambda columns: reduce(or_, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in columns])
    is_late = F.col("previous_risk_score").isNull()
    moved = F.xxhash64("prev_transaction_id") != F.col("old_prev")
    results = results.where(is_late | moved | differs(["txn_count_60s", "txn_count_30d"]))
    results = results.withColumn("flags_changed", ~is_late & differs(scoring.FLAGS))
    build, last = versions[-1].rsplit("/", 1)
    folder = f"{build}/version={int(last.rpartition('=')[2]) + 1}"
    _write(results.drop(*[c for c in before if c != "previous_risk_score"]), folder)
    return spark.read.parquet(folder).withColumn("is_late", is_late).where("is_late or flags_changed").select(*REPAIRED)
