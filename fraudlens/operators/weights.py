"""Learn the flag weights of the risk score from the fraud labels.

The fixed score weights (40 / 35 / 25) are a judgement. This operator fits a
logistic regression of the label on the three detector flags and turns the
coefficients into score weights. Because the features are three booleans,
the labelled payments first collapse into at most 16 (flags, label) cells with
counts; the regression is fitted on those weighted cells, which gives the
same maximum-likelihood fit as fitting on every payment while the fit itself
touches 16 rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.config import DEFAULT_CONFIG, RiskConfig

SIGNALS = (
    ("impossible_travel", "flag_impossible_travel"),
    ("velocity_spike", "flag_velocity_spike"),
    ("behavioral_drift", "flag_behavioral_drift"),
)

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("signal", T.StringType(), False),
    T.StructField("coefficient", T.DoubleType(), True),
    T.StructField("odds_ratio", T.DoubleType(), True),
    T.StructField("learned_weight", T.DoubleType(), True),
    T.StructField("fixed_weight", T.DoubleType(), True),
    T.StructField("labelled_rows", T.LongType(), True),
    T.StructField("intercept", T.DoubleType(), True),
])


def flag_label_cells(scores: DataFrame) -> DataFrame:
    """Counts of labelled payments per combination of flags and label."""
    flags = [F.col(c).cast("double").alias(c) for _, c in SIGNALS]
    return (
        scores.filter(F.col("labeled_fraud").isNotNull())
        .groupBy(*flags, F.col("labeled_fraud").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )


def learned_signal_weights(scores: DataFrame, config: RiskConfig = DEFAULT_CONFIG,
                           reg_param: float = 1e-3) -> DataFrame:
    """One row per signal: fitted coefficient, odds ratio and a 0-100 weight.

    Weights scale the positive coefficients to sum to 100, so they can
    replace the fixed weights directly; a signal that lowers the odds of
    fraud gets weight 0. A small ridge penalty keeps the fit finite when a
    flag perfectly separates the labels.
    """
    cells = flag_label_cells(scores).cache()
    spark = scores.sparkSession
    total = cells.agg(F.sum("n")).first()[0]
    if not total:
        rows = [(name, None, None, None, float(w), 0, None) for (name, _), w in zip(SIGNALS, config.weights)]
        return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
    features = VectorAssembler(inputCols=[c for _, c in SIGNALS], outputCol="features").transform(cells)
    model = LogisticRegression(
        labelCol="label", weightCol="n", regParam=reg_param, maxIter=1000, tol=1e-12,
        standardization=False,  # 0/1 flags; keeps the penalty the same as a fit on every row
    ).fit(features)
    cells.unpersist()
    coefs = [float(c) for c in model.coefficients]
    positive = sum(max(c, 0.0) for c in coefs)
    rows = []
    for (name, _), c, w in zip(SIGNALS, coefs, config.weights):
        learned = 100.0 * max(c, 0.0) / positive if positive > 0 else None
        rows.append((name, c, math.exp(c), learned, float(w), int(total), float(model.intercept)))
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
