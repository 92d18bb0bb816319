-- Payments whose event time is at or before the mark of their first nightly run.
-- needs: arrivals
SELECT transaction_id, user_id, transaction_timestamp, first_ingested_at, mark
FROM (
  SELECT s.*, (SELECT max(t.transaction_timestamp) FROM arrived t WHERE t.run < s.run) AS mark
  FROM arrived s
)
WHERE transaction_timestamp <= mark
