-- Staged payments after the latest time stored for the first half of the year.
-- needs: staged_payments
SELECT * FROM staged
WHERE transaction_timestamp > (SELECT max(transaction_timestamp) FROM staged
                               WHERE transaction_timestamp < TIMESTAMP '2025-07-01 00:00:00')
