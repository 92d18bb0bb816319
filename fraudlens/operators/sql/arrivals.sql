-- Staged payments with their first delivery time and first nightly run.
SELECT transaction_id, user_id, "timestamp" AS transaction_timestamp, ingested_at AS first_ingested_at,
       CAST(ingested_at AS DATE) + 1 AS run
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM payments
)
WHERE rn = 1 AND amount IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
