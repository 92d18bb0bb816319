-- Profile of the staged payments.
-- needs: staged_payments
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE NOT is_fraud) AS legitimate,
       count(*) FILTER (WHERE is_fraud IS NULL) AS unlabelled,
       count(*) FILTER (WHERE is_fraud AND fraud_type = 'impossible_travel') AS impossible_travel,
       count(*) FILTER (WHERE is_fraud AND fraud_type = 'velocity_spike') AS velocity_spike,
       count(*) FILTER (WHERE is_fraud AND fraud_type = 'behavioral_drift') AS behavioral_drift,
       count(*) FILTER (WHERE is_fraud AND fraud_type IS NULL) AS untyped_fraud,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud) / count(is_fraud) END AS fraud_rate,
       min(transaction_timestamp) AS first_timestamp, max(transaction_timestamp) AS last_timestamp
FROM staged
