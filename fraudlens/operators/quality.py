"""Declared data-quality rules: not-null, unique and accepted values.

Each check returns the failing rows or values, so an empty result means the
rule passes. ``quality_report`` evaluates a list of rules and counts failures
per rule, batching all rules of one table into as few passes as possible;
failures are reported as warnings and never stop a run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import ARCHETYPES, DISPOSITION_STATUSES, TIERS

log = logging.getLogger(__name__)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is SQL NULL (NaN is a value), all columns kept."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring on more than one row, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-null values not exactly in the allowed list, with row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    test: str  # not_null, unique or accepted_values
    values: tuple = ()

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"


# The declared rules over inputs and results.
DEFAULT_RULES = (
    Rule("payments", "transaction_id", "not_null"),
    Rule("payments", "user_id", "not_null"),
    Rule("payments", "timestamp", "not_null"),
    Rule("payments", "amount", "not_null"),
    Rule("payments", "latitude", "not_null"),
    Rule("payments", "longitude", "not_null"),
    Rule("payments", "transaction_id", "unique"),
    Rule("cardholders", "user_id", "not_null"),
    Rule("cardholders", "user_id", "unique"),
    Rule("dispositions", "disposition", "accepted_values", DISPOSITION_STATUSES),
    Rule("risk_scores", "transaction_id", "unique"),
    Rule("risk_scores", "risk_tier", "accepted_values", TIERS),
    Rule("user_risk_profiles", "user_id", "unique"),
    Rule("model_evaluation", "archetype", "accepted_values", ("OVERALL",) + tuple(a[0] for a in ARCHETYPES)),
)


# Columns that must be filled in the result tables.
RESULT_COLUMNS = {
    "travel_detector": ("transaction_id", "flag_impossible_travel"),
    "velocity_detector": ("transaction_id", "flag_velocity_spike"),
    "drift_detector": ("transaction_id", "flag_behavioral_drift"),
    "risk_scores": ("transaction_id", "risk_score", "risk_tier"),
    "fraud_attribution": ("transaction_id", "primary_fraud_attribution"),
    "user_risk_profiles": ("user_id", "user_risk_tier"),
    "model_evaluation": ("archetype", "precision_score", "recall_score", "f1_score"),
    "threshold_calibration": ("archetype", "threshold_value"),
}

# Further rules over the result tables alone.
RESULT_RULES = (
    *(Rule(table, column, "not_null") for table, columns in RESULT_COLUMNS.items() for column in columns),
    Rule("model_evaluation", "archetype", "unique"),
    Rule("user_risk_profiles", "user_risk_tier", "accepted_values", TIERS),
)


def _rule_row(rule: Rule, failures: F.Column) -> F.Column:
    return F.struct(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.test).alias("test"),
        F.col("checked_rows"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], rules=DEFAULT_RULES, checked_rows: bool = False) -> DataFrame:
    """Failure count per rule: NULL rows, repeated values, or values outside the list.

    All not-null and accepted-values rules of a table share one aggregate;
    each unique rule is one grouped count. Rules whose table is missing are
    skipped with a warning. ``checked_rows`` adds how many rows the table has.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        if table not in tables:
            log.warning("quality rules for %s skipped: table not given", table)
            continue
        df = tables[table]
        single = [r for r in trs if r.test in ("not_null", "accepted_values")]
        if single:
            aggs = [F.count("*").alias("checked_rows")]
            for i, r in enumerate(single):
                c = F.col(r.column)
                if r.test == "not_null":
                    aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
                else:
                    aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*r.values), c)).alias(f"f{i}"))
            rows = F.array(*[_rule_row(r, F.col(f"f{i}")) for i, r in enumerate(single)])
            parts.append(df.agg(*aggs).select(F.inline(rows)))
        for r in trs:
            if r.test == "unique":
                values = df.groupBy(r.column).agg(F.count("*").alias("n"))
                repeated = values.agg(
                    F.count_if(F.col(r.column).isNotNull() & (F.col("n") > 1)).alias("f"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("checked_rows"),
                )
                parts.append(repeated.select(F.inline(F.array(_rule_row(r, F.col("f"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if checked_rows else out.drop("checked_rows")


def warn_failures(report: DataFrame) -> list[tuple[str, int]]:
    """Log a warning for every failing rule; return the failing (rule, count) pairs.

    The report has one row per rule, so collecting it is bounded by the
    number of rules, not by the data.
    """
    failing = [(r["rule"], r["failures"]) for r in report.filter(F.col("failures") > 0).collect()]
    for name, n in failing:
        log.warning("data-quality rule %s failed on %d rows or values", name, n)
    return failing
