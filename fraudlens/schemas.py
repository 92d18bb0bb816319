"""Declared schemas of the raw inputs and the staged tables.

Inputs are always read with these schemas, never inferred, so that a file
with a drifted type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B, L, TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_PAYMENTS = _schema(
    ("transaction_id", S),
    ("user_id", S),
    ("timestamp", TS),
    ("amount", D),
    ("merchant_name", S),
    ("merchant_category", S),
    ("city", S),
    ("country", S),
    ("latitude", D),
    ("longitude", D),
    ("is_fraud", B),
    ("fraud_type", S),
    ("ingested_at", TS),
)

STAGED_PAYMENTS = _schema(
    ("transaction_id", S),
    ("user_id", S),
    ("transaction_timestamp", TS),
    ("amount", D),
    ("merchant_name", S),
    ("merchant_category", S),
    ("city", S),
    ("country", S),
    ("latitude", D),
    ("longitude", D),
    ("is_fraud", B),
    ("fraud_type", S),
)

STAGED_COLUMNS = [f.name for f in STAGED_PAYMENTS.fields]

CARDHOLDERS = _schema(
    ("user_id", S),
    ("home_city", S),
    ("home_country", S),
    ("home_lat", D),
    ("home_lon", D),
    ("avg_amount", D),
    ("std_amount", D),
)

DISPOSITIONS = _schema(
    ("decision_seq", L),
    ("transaction_id", S),
    ("disposition", S),
    ("decided_at", TS),
    ("analyst_id", S),
)

CITIES = _schema(("city", S), ("country", S), ("latitude", D), ("longitude", D))

CITY_PAIRS = _schema(("pair_id", T.IntegerType()), ("origin_city", S), ("dest_city", S))

QUARANTINE = _schema(("transaction_id", S), ("ingested_at", TS), ("reason", S))

# Column lists of the result tables, in order.
TRAVEL_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_category",
    "city", "country", "latitude", "longitude", "is_fraud", "fraud_type",
    "prev_transaction_id", "prev_timestamp", "prev_city", "prev_latitude", "prev_longitude",
    "time_gap_hours", "distance_miles", "ground_speed_mph", "flag_impossible_travel",
]

VELOCITY_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_category",
    "city", "country", "is_fraud", "fraud_type",
    "txn_count_60s", "amount_sum_60s", "amount_avg_60s", "flag_velocity_spike",
]

DRIFT_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_category",
    "city", "country", "is_fraud", "fraud_type",
    "rolling_avg_30d", "rolling_std_30d", "txn_count_30d", "z_score", "flag_behavioral_drift",
]

SIGNAL_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_name",
    "merchant_category", "city", "country", "latitude", "longitude",
    "labeled_fraud", "labeled_fraud_type",
    "flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift",
    "ground_speed_mph", "distance_miles", "time_gap_hours", "prev_city",
    "txn_count_60s", "amount_sum_60s", "z_score", "rolling_avg_30d", "rolling_std_30d",
]

SCORE_COLUMNS = SIGNAL_COLUMNS + ["risk_score", "risk_tier", "detected_fraud"]

ATTRIBUTION_COLUMNS = [
    "transaction_id", "user_id", "transaction_timestamp", "amount", "merchant_name",
    "merchant_category", "city", "country", "latitude", "longitude",
    "risk_score", "risk_tier",
    "flag_impossible_travel", "flag_velocity_spike", "flag_behavioral_drift",
    "primary_fraud_attribution", "ground_speed_mph", "distance_miles", "time_gap_hours",
    "prev_city", "txn_count_60s", "z_score", "rolling_avg_30d",
    "labeled_fraud", "labeled_fraud_type", "detection_accuracy",
]

USER_PROFILE_COLUMNS = [
    "user_id", "home_city", "home_country", "user_risk_tier", "total_transactions",
    "total_spend", "impossible_travel_count", "velocity_spike_count",
    "behavioral_drift_count", "total_flags", "avg_risk_score", "max_risk_score",
    "fraud_rate_pct",
]

EVALUATION_COLUMNS = [
    "archetype", "true_positives", "false_positives", "false_negatives", "true_negatives",
    "total_samples", "precision_score", "recall_score", "f1_score", "accuracy",
    "false_positive_rate",
]

CALIBRATION_COLUMNS = [
    "archetype", "threshold_value", "threshold_unit", "tp", "fp", "fn",
    "precision_score", "recall_score", "f1_score",
]
