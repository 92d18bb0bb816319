"""Risk scores and alerts maintained from a stream of payment files.

Structured Streaming's built-in stateful operators cannot express the
detectors (a previous-row link with no time limit and range frames over each
card's history), so the stream works inside ``foreachBatch`` on stored tables:

* ``results``: the detector and score tables, as ``plans.repair`` keeps them;
* ``delivered/batch_id=k/event_date=d``: ids that arrived in micro-batch k;
* ``applied/batch_id=k``: written last, when micro-batch k is complete.

Each micro-batch stages its rows, drops copies of ids delivered earlier and
adds the rest to the tables, which corrects every stored row that they enter,
whether they arrive in order or late. Only payments from the earliest new one
minus the detectors' windows on are computed anew, and only rows that are new or
change are written; so the cost of a batch doesn't grow with the history.
The final state equals a batch build, however the input was cut into batches.

A completed micro-batch is skipped when it is replayed, and an interrupted one
is finished; Spark's checkpoint makes sure no input file is lost or read twice.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens import schemas
from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.operators import scoring
from fraudlens.operators.groups import without_keys
from fraudlens.plans.repair import read_table, repair_late_payments, store_results, stored_versions
from fraudlens.plans.workspace import finished, stored
from fraudlens.sources.staging import stage_payments

log = logging.getLogger(__name__)


class ScoreUpdater:
    """The ``foreachBatch`` function that keeps scores and alerts current."""

    def __init__(self, state_dir: str, config: RiskConfig = DEFAULT_CONFIG):
        self.root = state_dir.rstrip("/")
        self.config = config

    def _delivered_before(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """Ids that earlier micro-batches delivered, of the event dates in ``batch``.

        Copies of a payment have its event time, so other dates hold none.
        """
        try:
            ids = spark.read.schema("transaction_id string, batch_id bigint, event_date date").parquet(f"{self.root}/delivered")
        except AnalysisException:
            return spark.createDataFrame([], "transaction_id string")
        first, last = batch.agg(F.min("event_date"), F.max("event_date")).first()
        return ids.where((F.col("batch_id") < batch_id) & F.col("event_date").between(F.lit(first), F.lit(last))).select("transaction_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        applied = f"{self.root}/applied/batch_id={batch_id}"
        if finished(spark, applied):
            log.info("micro-batch %d already applied; skipped", batch_id)
            return
        # A delivery counts even if it was rejected: a later, complete copy of the
        # transaction is a repeat, as it is in a batch build.
        ids = batch.select("transaction_id", F.to_date("timestamp").alias("event_date")).distinct()
        ids.write.mode("overwrite").partitionBy("event_date").parquet(f"{self.root}/delivered/batch_id={batch_id}")
        seen = self._delivered_before(spark, ids, batch_id)
        fresh = stored(without_keys(stage_payments(batch).staged, seen, "transaction_id").select(*schemas.STAGED_COLUMNS), "fresh_payments")
        results = f"{self.root}/results"
        if stored_versions(spark, results):
            repair_late_payments(spark, results, fresh, self.config)
        elif not fresh.isEmpty():
            store_results(fresh, results, self.config)
        spark.range(1).write.mode("overwrite").parquet(applied)


def start_scoring_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                         config: RiskConfig = DEFAULT_CONFIG, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet payment files arriving in ``source_dir``.

    With ``available_now`` the query processes what is there and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.
    """
    stream = (
        spark.readStream.schema(schemas.RAW_PAYMENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(ScoreUpdater(state_dir, config))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current risk score of every accepted payment."""
    return read_table(spark, f"{state_dir.rstrip('/')}/results", "risk_scores").select(*schemas.SCORE_COLUMNS)


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current alert table: every payment that is detected now."""
    return scoring.fraud_attribution(current_scores(spark, state_dir))


__all__ = ["ScoreUpdater", "current_alerts", "current_scores", "start_scoring_stream"]
