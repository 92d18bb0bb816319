-- Staged payments: each transaction's earliest delivery, kept when amount and position are present.
SELECT transaction_id, user_id, "timestamp" AS transaction_timestamp, amount, merchant_name,
       merchant_category, city, country, latitude, longitude, is_fraud, fraud_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn
  FROM payments
)
WHERE rn = 1 AND amount IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
