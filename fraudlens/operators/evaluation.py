"""Evaluation of the detectors against labels, and threshold calibration.

Every table costs one scan. Confusion counts are one global aggregate of
conditional counts, unstacked with ``inline``. Threshold sweeps put each row
in a bin (the number of grid thresholds it passes) and count rows per
(archetype, bin, truth); the per-threshold cells are sums over that small
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import schemas
from fraudlens.config import ARCHETYPES, DEFAULT_CONFIG, RiskConfig
from fraudlens.functions.numeric import ratio_or_zero, round_half_away
from fraudlens.functions.timecols import month_start


def _cells(actual: F.Column, predicted: F.Column, prefix: str) -> list[F.Column]:
    return [
        F.count_if(predicted & actual).alias(prefix + "tp"),
        F.count_if(predicted & ~actual).alias(prefix + "fp"),
        F.count_if(~predicted & actual).alias(prefix + "fn"),
        F.count_if(~predicted & ~actual).alias(prefix + "tn"),
    ]


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """TP, FP, FN and TN overall and per archetype (4 rows).

    OVERALL compares ``detected_fraud`` with ``labeled_fraud``; unlabelled rows
    fall in no cell. Each archetype compares its flag with
    ``labeled_fraud_type == name`` (false when NULL), so every row counts.
    """
    cols = _cells(F.col("labeled_fraud"), F.col("detected_fraud"), "o_")
    names = [("OVERALL", "o_")]
    for i, (name, label, flag) in enumerate(ARCHETYPES):
        actual = F.coalesce(F.col("labeled_fraud_type") == label, F.lit(False))
        cols += _cells(actual, F.col(flag), f"a{i}_")
        names.append((name, f"a{i}_"))
    counts = scores.agg(*cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("archetype"),
                F.col(p + "tp").alias("true_positives"),
                F.col(p + "fp").alias("false_positives"),
                F.col(p + "fn").alias("false_negatives"),
                F.col(p + "tn").alias("true_negatives"),
            )
            for name, p in names
        ]
    )
    return counts.select(F.inline(rows))


def evaluation_metrics(confusion: DataFrame) -> DataFrame:
    """Add total, precision, recall, F1, accuracy and false-positive rate (6 places)."""
    tp, fp, fn, tn = (F.col(c) for c in ("true_positives", "false_positives", "false_negatives", "true_negatives"))
    total = tp + fp + fn + tn
    p = ratio_or_zero(tp, tp + fp)
    r = ratio_or_zero(tp, tp + fn)
    f1 = F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))
    accuracy = F.when(total > 0, (tp + tn).cast("double") / total.cast("double"))
    return confusion.select(
        "archetype", "true_positives", "false_positives", "false_negatives", "true_negatives",
        total.alias("total_samples"),
        round_half_away(p, 6).alias("precision_score"),
        round_half_away(r, 6).alias("recall_score"),
        round_half_away(f1, 6).alias("f1_score"),
        round_half_away(accuracy, 6).alias("accuracy"),
        round_half_away(ratio_or_zero(fp, fp + tn), 6).alias("false_positive_rate"),
    )


def model_evaluation(scores: DataFrame) -> DataFrame:
    """Confusion counts and metrics, overall and per archetype."""
    return evaluation_metrics(confusion_matrix(scores)).select(*schemas.EVALUATION_COLUMNS)


def metrics_long(evaluation: DataFrame) -> DataFrame:
    """Per-archetype precision, recall and F1 as (archetype, metric, value) rows."""
    names = {"precision_score": "Precision", "recall_score": "Recall", "f1_score": "F1"}
    long = evaluation.filter(F.col("archetype") != "OVERALL").unpivot(
        "archetype", list(names), "metric", "value"
    )
    metric = F.col("metric")
    for raw, nice in names.items():
        metric = F.when(F.col("metric") == raw, F.lit(nice)).otherwise(metric)
    return long.select("archetype", metric.alias("metric"), F.col("value").cast("double").alias("value"))


def confusion_grid(evaluation: DataFrame) -> DataFrame:
    """The OVERALL confusion matrix as four actual-by-predicted cells."""
    cell = lambda a, p, c: F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("cell_count"))
    cells = F.array(
        cell("Actual Fraud", "Predicted Fraud", "true_positives"),
        cell("Actual Fraud", "Predicted Legit", "false_negatives"),
        cell("Actual Legit", "Predicted Fraud", "false_positives"),
        cell("Actual Legit", "Predicted Legit", "true_negatives"),
    )
    return evaluation.filter(F.col("archetype") == "OVERALL").select(F.inline(cells))


# --- threshold sweeps -------------------------------------------------------

SWEEPS = {
    # archetype: (label, measure column, unit, comparison)
    "IMPOSSIBLE_TRAVEL": ("impossible_travel", "ground_speed_mph", "mph", ">"),
    "VELOCITY_SPIKE": ("velocity_spike", "txn_count_60s", "txn_count_60s", ">="),
    "BEHAVIORAL_DRIFT": ("behavioral_drift", "z_score", "z_score_sigma", "abs>"),
}


def _grid(config: RiskConfig, archetype: str) -> list[float]:
    grid = {
        "IMPOSSIBLE_TRAVEL": config.speed_grid,
        "VELOCITY_SPIKE": config.velocity_grid,
        "BEHAVIORAL_DRIFT": config.zscore_grid,
    }[archetype]
    return sorted(float(t) for t in grid)


def _bin_struct(archetype: str, grid: list[float]) -> F.Column:
    """(archetype, bin, truth) of a row: bin counts the grid thresholds it passes.

    The grid is ascending and each test is monotone, so the row is predicted
    at the j-th threshold exactly when its bin exceeds j.
    """
    label, measure, _, op = SWEEPS[archetype]
    value = F.abs(F.col(measure)) if op == "abs>" else F.col(measure)
    passes = [F.coalesce(value >= F.lit(t) if op == ">=" else value > F.lit(t), F.lit(False)) for t in grid]
    bin_ = sum((F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in passes), F.lit(0))
    truth = F.col("is_fraud") & (F.col("fraud_type") == label)  # NULL: in no cell
    return F.struct(F.lit(archetype).alias("archetype"), bin_.alias("bin"), truth.alias("truth"))


def _metrics(tp: F.Column, fp: F.Column, fn: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """Precision, recall and F1 at 4 places."""
    prec, rec = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f1 = F.when(prec + rec > 0, F.lit(2.0) * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    return round_half_away(prec, 4), round_half_away(rec, 4), round_half_away(f1, 4)


def _sweep(detector: DataFrame, archetypes: list[str], config: RiskConfig, by: list[F.Column] | None = None) -> DataFrame:
    """Counts and metrics per archetype and threshold from one pass over the detector rows.

    Rows are reduced map-side to (archetype, bin, truth) counts, at most a
    few dozen groups per value of the optional ``by`` columns, and the
    per-threshold cells are sums over that table. An empty input yields no
    groups and so no rows.
    """
    rows = F.array(*[_bin_struct(a, _grid(config, a)) for a in archetypes])
    keys = by or []
    key_names = detector.select(*keys).columns if keys else []
    bins = (
        detector.select(*keys, F.explode(rows).alias("r"))
        .groupBy(*key_names, "r.archetype", "r.bin", "r.truth")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    arch = F.col("archetype")
    grid_col = F.lit(None).cast("array<double>")
    unit_col = F.lit(None).cast("string")
    for a in archetypes:
        grid_col = F.when(arch == a, F.array(*[F.lit(t) for t in _grid(config, a)])).otherwise(grid_col)
        unit_col = F.when(arch == a, F.lit(SWEEPS[a][2])).otherwise(unit_col)
    per_t = bins.select(
        *key_names, "archetype", "bin", "truth", "n", unit_col.alias("threshold_unit"),
        F.posexplode(grid_col).alias("j", "threshold_value"),
    )
    pred = F.col("bin") > F.col("j")
    truth = F.col("truth")
    cells = per_t.groupBy(*key_names, "archetype", "threshold_value", "threshold_unit").agg(
        F.coalesce(F.sum(F.when(pred & truth, F.col("n"))), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.sum(F.when(pred & ~truth, F.col("n"))), F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce(F.sum(F.when(~pred & truth, F.col("n"))), F.lit(0)).cast("bigint").alias("fn"),
    )
    prec, rec, f1 = _metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return cells.select(
        *key_names, "archetype", "threshold_value", "threshold_unit", "tp", "fp", "fn",
        prec.alias("precision_score"), rec.alias("recall_score"), f1.alias("f1_score"),
    )


def threshold_sweep(detector: DataFrame, archetype: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Precision, recall and F1 of one detector at each threshold of its grid.

    Truth is ``is_fraud AND fraud_type = label`` in SQL three-valued logic, so
    a fraud row without a type counts in no cell. Empty input gives no rows.
    """
    return _sweep(detector, [archetype], config).orderBy("threshold_value")


def speed_sweep(travel: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return threshold_sweep(travel, "IMPOSSIBLE_TRAVEL", config)


def velocity_sweep(velocity: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return threshold_sweep(velocity, "VELOCITY_SPIKE", config)


def zscore_sweep(drift: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    return threshold_sweep(drift, "BEHAVIORAL_DRIFT", config)


def threshold_calibration(travel: DataFrame, velocity: DataFrame, drift: DataFrame,
                          config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three sweeps stacked, one row per archetype and threshold.

    When the three inputs are the same DataFrame (the fused detector output)
    all three sweeps come from one pass over it.
    """
    if travel is velocity is drift:
        stacked = _sweep(travel, list(SWEEPS), config)
    else:
        stacked = (
            _sweep(travel, ["IMPOSSIBLE_TRAVEL"], config)
            .unionByName(_sweep(velocity, ["VELOCITY_SPIKE"], config))
            .unionByName(_sweep(drift, ["BEHAVIORAL_DRIFT"], config))
        )
    return stacked.select(*schemas.CALIBRATION_COLUMNS).orderBy("archetype", "threshold_value")


def joint_threshold_search(detected: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Precision, recall and F1 of all three detectors together, at every combination of their thresholds.

    One pass counts payments by how many thresholds of each grid they pass. A payment stays
    undetected at all combinations above these, so the counts are sent to those, and what
    is left of all frauds and non-frauds was detected. ``unbeaten`` marks combinations that no
    other one betters in frauds found and false alarms.
    """
    names = ("speed_threshold", "count_threshold", "z_threshold")
    grids = [_grid(config, a) for a in SWEEPS]
    bins = [_bin_struct(a, grid)["bin"].alias(name) for a, grid, name in zip(SWEEPS, grids, names)]
    passed = detected.select(*bins, F.col("is_fraud").alias("truth")).groupBy(*names).agg(
        F.count_if("truth").alias("frauds"), F.count_if(~F.col("truth")).alias("others")
    )
    onwards = passed
    for grid, name in zip(grids, names):
        onwards = onwards.where(F.col(name) < len(grid)).withColumn(name, F.explode(F.sequence(F.col(name), F.lit(len(grid) - 1))))
    # One empty count for every combination, unless there are no payments.
    every = passed.limit(1)
    for grid, name in zip(grids, names):
        every = every.withColumn(name, F.explode(F.array(*[F.lit(k) for k in range(len(grid))])))
    every = every.withColumn("frauds", F.lit(0).cast("bigint")).withColumn("others", F.lit(0).cast("bigint"))
    missed = onwards.unionByName(every).groupBy(*names).agg(F.sum("frauds").alias("fn"), F.sum("others").alias("tn"))
    frauds, others = passed.agg(F.sum("frauds")).scalar(), passed.agg(F.sum("others")).scalar()
    cells = missed.select(
        *[F.get(F.array(*[F.lit(t) for t in grid]), F.col(name)).alias(name) for grid, name in zip(grids, names)],
        (frauds - F.col("fn")).alias("tp"), (others - F.col("tn")).alias("fp"), "fn",
    )
    prec, rec, f1 = _metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    order = Window.orderBy("fp")  # one row per combination
    fewer = F.max("tp").over(order.rangeBetween(Window.unboundedPreceding, -1))
    equal = F.max("tp").over(order.rangeBetween(0, 0))
    unbeaten = (F.col("tp") > F.coalesce(fewer, F.lit(-1))) & (F.col("tp") == equal)
    return cells.select(*names, "tp", "fp", "fn", prec.alias("precision_score"), rec.alias("recall_score"), f1.alias("f1_score"), unbeaten.alias("unbeaten"))


def monthly_calibration(detected: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The threshold calibration per calendar month of the payments.

    Shows whether each detector's best threshold holds over the year. One
    pass over the fused detector output; grouped counts stay small (months
    times bins).
    """
    month = month_start("transaction_timestamp").alias("month")
    return _sweep(detected, list(SWEEPS), config, by=[month]).orderBy("month", "archetype", "threshold_value")


def best_thresholds(calibration: DataFrame) -> DataFrame:
    """Each archetype's threshold with the highest F1; ties go to the smaller threshold."""
    best = calibration.groupBy("archetype").agg(
        F.max(F.struct(F.col("f1_score"), (-F.col("threshold_value")).alias("neg_t"),
                       *[F.col(c).alias("c_" + c) for c in schemas.CALIBRATION_COLUMNS])).alias("b")
    )
    return best.select(*[F.col("b.c_" + c).alias(c) for c in schemas.CALIBRATION_COLUMNS])


def walk_forward_validation(detected: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each detector's best threshold on all earlier payments, measured on the next quarter.

    One row per archetype and calendar quarter with payments, but for the first. One
    pass counts all thresholds per quarter; the past of a quarter is a running sum
    over those counts.
    """
    quarter = F.trunc(F.col("transaction_timestamp").cast("date"), "quarter").alias("quarter_start")
    tests = _sweep(detected, list(SWEEPS), config, by=[quarter])
    past = Window.partitionBy("archetype", "threshold_value").orderBy("quarter_start").rowsBetween(Window.unboundedPreceding, -1)
    trained = tests.withColumn("train_f1_score", _metrics(*(F.sum(c).over(past) for c in ("tp", "fp", "fn")))[2])
    trained = trained.withColumn("earlier", F.count("*").over(past)).where("earlier > 0")
    shown = ["threshold_value", "threshold_unit", "train_f1_score", "tp", "fp", "fn", "precision_score", "recall_score", "f1_score"]
    order = F.struct("train_f1_score", -F.col("threshold_value"))
    return trained.groupBy("quarter_start", "archetype").agg(F.max_by(F.struct(*shown), order).alias("b")).select("quarter_start", "archetype", "b.*")
