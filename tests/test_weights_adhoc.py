"""Learned weights against a fit on every row; ad-hoc SQL against the DataFrame API."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.operators import weights
from fraudlens.plans.adhoc import adhoc_sql

from compare import assert_same_rows


def test_cell_fit_equals_fit_on_every_row(spark, sf001):
    scores = jobs.risk_scores(spark, sf001).checkpoint()
    got = {r["signal"]: r for r in weights.learned_signal_weights(scores).collect()}
    flags = [c for _, c in weights.SIGNALS]
    rows = scores.filter(F.col("labeled_fraud").isNotNull()).select(
        *[F.col(c).cast("double").alias(c) for c in flags], F.col("labeled_fraud").cast("double").alias("label")
    )
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=1000, tol=1e-12, standardization=False).fit(
        VectorAssembler(inputCols=flags, outputCol="features").transform(rows)
    )
    for (name, _), coef in zip(weights.SIGNALS, model.coefficients):
        assert math.isclose(got[name]["coefficient"], coef, rel_tol=1e-3, abs_tol=1e-3)
    learned = [r["learned_weight"] for r in got.values() if r["learned_weight"] is not None]
    assert math.isclose(sum(learned), 100.0, rel_tol=1e-9)
    assert all(r["labelled_rows"] == rows.count() for r in got.values())


def test_adhoc_sql_equals_dataframe_api(spark, sf001):
    scores = jobs.risk_scores(spark, sf001)
    via_sql = adhoc_sql(spark, {"risk_scores": scores},
                        "SELECT risk_tier, count(*) AS n, sum(amount) AS amount FROM risk_scores GROUP BY risk_tier")
    via_api = scores.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    assert_same_rows(via_sql.toPandas(), via_api.toPandas())
    assert jobs.adhoc_sql(spark, sf001).count() > 0
