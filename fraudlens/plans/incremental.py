"""Incremental detection: append detector rows for new payments only.

Stored detector tables are the state. A run finds the latest event time
already stored (the mark), takes the staged payments after it, and computes
their detector rows with each card's earlier history as context: the card's
payments within the baseline and velocity windows before the new ones, plus
its last payment before those, however old (the previous-payment link has no
time limit). On in-order data, a sequence of runs therefore stores exactly
what one full build would.

Payments at or before the mark that are not stored yet arrived late; they are
reported separately and left for a full refresh.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.operators import detectors
from fraudlens.sources.staging import delivered_columns, first_deliveries

DETECTOR_TABLES = {
    "travel_detector": schemas.TRAVEL_COLUMNS,
    "velocity_detector": schemas.VELOCITY_COLUMNS,
    "drift_detector": schemas.DRIFT_COLUMNS,
}


COMMIT = "seq bigint, run string, full_build boolean, mark timestamp_ntz"


def latest_mark(stored: DataFrame) -> F.Column:
    """The largest stored event time, as a scalar subquery (NULL when empty)."""
    return stored.agg(F.max("transaction_timestamp")).scalar()


def new_payments_since_mark(staged: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Staged payments strictly later than the stored mark; all when nothing is stored."""
    if stored is None:
        return staged
    mark = latest_mark(stored)
    return staged.filter(mark.isNull() | (F.col("transaction_timestamp") > mark))


def staged_with_arrival(raw: DataFrame) -> DataFrame:
    """Staged payments with ``first_ingested_at``, the earliest delivery time; other columns as in ``raw``."""
    first = first_deliveries(raw).filter(
        F.col("amount").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return first.select(
        *[F.col(c) for c in schemas.STAGED_COLUMNS if c in raw.columns],
        F.col("timestamp").alias("transaction_timestamp"),
        F.col("ingested_at").alias("first_ingested_at"),
    )


def with_marks(arrivals: DataFrame) -> DataFrame:
    """Payments of ``staged_with_arrival`` with the ``mark`` that nightly runs had passed before they arrived.

    A run at each midnight sees the payments first delivered before it. A
    payment's first run is the midnight after its first delivery; its mark is
    the latest event time seen by earlier runs, null in the first run. The running
    maximum is taken over one row per run day, so its window spans the calendar, not
    the payments.
    """
    st = arrivals.withColumn("_run", F.date_add(F.col("first_ingested_at").cast("date"), 1))
    per_run = st.groupBy("_run").agg(F.max("transaction_timestamp").alias("_run_max"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select("_run", F.max("_run_max").over(earlier).alias("mark"))
    return st.join(F.broadcast(marks), "_run", "left").drop("_run")  # one row per day


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Payments that arrive after nightly runs already passed their event time: at or before their mark."""
    marked = with_marks(staged_with_arrival(delivered_columns(raw, ["user_id", "transaction_timestamp"])))
    return marked.filter(F.col("transaction_timestamp") <= F.col("mark")).select(
        "transaction_id", "user_id", "transaction_timestamp", "first_ingested_at", "mark"
    )


def history_context(earlier: DataFrame, new: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earlier payments that new payments' detector rows depend on.

    ``earlier`` holds, for each card, only payments before its first new one.
    The context is every earlier payment of a card with new payments from the
    global lower bound (the earliest new payment minus the baseline and
    velocity windows) on, plus each such card's last payment before that
    bound, however old, for the previous-payment link. The bound is one
    scalar, so a time-partitioned history is pruned at the scan; the old
    anchors come from a map-side combined aggregate, so no card's whole
    history is gathered in one task.
    """
    reach_seconds = (config.baseline_us + config.velocity_us) / 1e6
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(reach_seconds))
    lower = new.agg(F.min("transaction_timestamp")).scalar() - reach
    active = new.select("user_id").distinct()
    recent = earlier.filter(F.col("transaction_timestamp") >= lower).join(active, "user_id", "left_semi")
    cols = ["transaction_timestamp", "transaction_id"] + [
        c for c in schemas.STAGED_COLUMNS if c not in ("transaction_timestamp", "transaction_id", "user_id")
    ]
    anchors = (
        earlier.filter(F.col("transaction_timestamp") < lower)
        .groupBy("user_id")
        .agg(F.max(F.struct(*cols)).alias("_l"))
        .join(active, "user_id", "left_semi")
        .select("user_id", *[F.col("_l." + c).alias(c) for c in cols])
    )
    return recent.select(*schemas.STAGED_COLUMNS).unionByName(anchors.select(*schemas.STAGED_COLUMNS))


@dataclass(frozen=True)
class IncrementalRun:
    """What one incremental run appended and what it found late."""

    appended_travel: DataFrame
    late: DataFrame
    full_build: bool


def _committed(spark: SparkSession, root: str) -> list[Row]:
    """The finished runs since the last full build, one row each."""
    try:
        runs = spark.read.schema(COMMIT).parquet(f"{root}/commits").orderBy("seq").collect()
    except AnalysisException:
        return []
    last_full = max((i for i, r in enumerate(runs) if r.full_build), default=0)
    return runs[last_full:]


def _commit(appended: DataFrame, root: str, seq: int, run: str, full_build: bool) -> None:
    """Declare a run finished: one row in one file."""
    mark = appended.agg(F.max("transaction_timestamp").alias("mark"))
    row = mark.select(F.lit(seq).cast("bigint").alias("seq"), F.lit(run).alias("run"), F.lit(full_build).alias("full_build"), "mark")
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def incremental_detect(spark: SparkSession, staged: DataFrame, store_dir: str,
                       config: RiskConfig = DEFAULT_CONFIG, full_refresh: bool = False,
                       context: bool = True) -> IncrementalRun:
    """Append detector rows for payments newer than the stored mark.

    ``staged`` holds staged payments, with ``first_ingested_at`` if late payments
    should name it. A missing or empty store, or ``full_refresh``, rebuilds it from
    every staged payment. Otherwise new rows are computed with their history context
    and appended. ``context=False`` computes new rows from the new payments alone, as
    a plain time-filtered batch would: each run then starts without history, so its
    results differ from a full build at every batch boundary.

    A run writes the rows of all three detectors to a folder of its own, once, and
    the payments it found late beside them. Its commit comes last: readers and later
    runs ignore a run that stopped before it, so the next run does its work again.
    """
    root = store_dir.rstrip("/")
    runs = _committed(spark, root)
    latest = max((r.mark for r in runs if r.mark is not None), default=None)
    rebuild = full_refresh or latest is None
    mark = F.lit(None if latest is None else latest.isoformat(" ")).cast("timestamp_ntz")
    time = F.col("transaction_timestamp")
    rows = staged.select(*schemas.STAGED_COLUMNS)
    if rebuild:
        det, unseen = detectors.detect_all(rows, config), staged.limit(0)
    else:
        new, earlier = rows.filter(time > mark), rows.filter(time <= mark)
        known = stored_detectors(spark, root)["travel_detector"].select("transaction_id")
        unseen = staged.filter(time <= mark).join(known, "transaction_id", "left_anti")
        if context:
            new = new.unionByName(history_context(earlier, new, config))
        det = detectors.detect_all(new, config).filter(time > mark)

    run = uuid.uuid4().hex
    path = f"{root}/runs/{run}"
    columns = dict.fromkeys(c for cols in DETECTOR_TABLES.values() for c in cols)
    det.select(*columns).write.parquet(f"{path}/detectors")
    arrived = F.col("first_ingested_at") if "first_ingested_at" in staged.columns else F.lit(None).cast("timestamp_ntz")
    late = unseen.select("transaction_id", "user_id", "transaction_timestamp", arrived.alias("first_ingested_at"), mark.alias("mark"))
    late.write.parquet(f"{path}/late_payments")

    appended = spark.read.parquet(f"{path}/detectors")
    _commit(appended, root, runs[-1].seq + 1 if runs else 0, run, rebuild)
    return IncrementalRun(appended.select(*schemas.TRAVEL_COLUMNS), spark.read.parquet(f"{path}/late_payments"), rebuild)


def stored_detectors(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The stored detector tables by name, as of the last finished run."""
    root = store_dir.rstrip("/")
    rows = spark.read.parquet(*[f"{root}/runs/{r.run}/detectors" for r in _committed(spark, root)])
    return {name: rows.select(*cols) for name, cols in DETECTOR_TABLES.items()}


__all__ = [
    "IncrementalRun",
    "history_context",
    "incremental_detect",
    "late_arrivals",
    "new_payments_since_mark",
    "staged_with_arrival",
    "with_marks",
    "stored_detectors",
]
