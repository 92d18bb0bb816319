"""Every query with a reference SQL statement matches it on the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest

from fraudlens import jobs
from fraudlens.reference_sql import reference_sql

from compare import assert_same_rows

TABLES = ("payments", "cardholders", "dispositions", "cities", "city_pairs")
STATEMENTS = reference_sql()


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(name, spark, sf001, duck):
    expected = duck.execute(STATEMENTS[name]).df()
    df = getattr(jobs, name)(spark, sf001)
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert len(expected) > 0, "reference result is empty"
    assert_same_rows(actual, expected)


# Queries whose input cleaning matters most, also checked on the tables with
# nulls, repeated deliveries, repeated keys and malformed decisions.
ODD_TABLE_QUERIES = (
    "stage_payments", "risk_scores", "user_risk_profiles", "model_evaluation",
    "threshold_calibration", "late_arrivals", "triage_worklist", "disposition_counts",
    "check_accepted_values", "check_unique", "inject_drift", "dataset_profile",
)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/odd/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", ODD_TABLE_QUERIES)
def test_query_matches_reference_sql_on_odd_tables(name, spark, data_root, duck_odd):
    expected = duck_odd.execute(STATEMENTS[name]).df()
    actual = getattr(jobs, name)(spark, f"{data_root}/odd").toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
