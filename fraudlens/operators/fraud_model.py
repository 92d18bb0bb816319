"""A fraud model trained on past labels and judged on later payments."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: What the model sees of a payment: itself and its card's payments up to it, never a label.
SIGNALS = (
    "amount", "ground_speed_mph", "distance_miles", "time_gap_hours", "txn_count_60s", "amount_sum_60s",
    "txn_count_30d", "rolling_avg_30d", "rolling_std_30d", "z_score",
    "flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift",
)


def fraud_model_holdout(detected: DataFrame, split: str, model_dir: str, trees: int = 40, depth: int = 7) -> DataFrame:
    """Fraud probability of every payment from ``split`` on, by a forest trained on all labelled ones before.

    ``detected`` is the stored output of ``detectors.detect_all``. The model is saved to
    ``model_dir/model``, and beside it, as the table ``figures`` (figure, value), each signal's
    importance and the precision, recall and F1 that a probability above one half has on the
    later labelled payments. If the
    past holds only one class, or no labels, every probability is the past share of fraud.
    """
    signal = lambda c: F.nanvl(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)), F.lit(-1.0)).alias(c)
    keys = ["transaction_id", "user_id", "transaction_timestamp", "is_fraud"]
    rows = detected.select(*keys, F.struct(*(signal(c) for c in SIGNALS)).alias("s")).select(*keys, "s.*")
    rows = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(rows).select(*keys, "features")
    before = F.col("transaction_timestamp") < F.lit(split).cast("timestamp_ntz")
    past, later = rows.where(before & F.col("is_fraud").isNotNull()), rows.where(~before)

    fraud, labelled = past.agg(F.count_if("is_fraud"), F.count("*")).first()
    if fraud in (0, labelled):
        log.warning("no fraud model: %d of %d labelled payments are fraud", fraud, labelled)
        share = F.lit(fraud / labelled if labelled else 0.0)
        return later.select(*keys, share.alias("fraud_probability"))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7)
    model = forest.fit(past.select("features", F.col("is_fraud").cast("double").alias("label")))
    model.save(f"{model_dir}/model")

    scored = model.transform(later).select(*keys, vector_to_array("probability")[1].alias("fraud_probability"))
    called = F.col("fraud_probability") > 0.5
    hits, calls, frauds = scored.where("is_fraud is not null").agg(
        F.count_if(called & F.col("is_fraud")), F.count_if(called), F.count_if("is_fraud")
    ).first()
    figures = {"precision": hits / max(calls, 1), "recall": hits / max(frauds, 1), "f1": 2 * hits / max(calls + frauds, 1)}
    figures |= {f"importance of {c}": v for c, v in zip(SIGNALS, model.featureImportances.toArray().tolist())}
    detected.sparkSession.createDataFrame(list(figures.items()), "figure string, value double").coalesce(1).write.parquet(f"{model_dir}/figures")
    log.info("fraud model and its figures are in %s", model_dir)
    return scored
