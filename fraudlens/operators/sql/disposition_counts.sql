-- Transactions per latest status.
-- needs: latest_status
SELECT disposition, count(*) AS transaction_count FROM latest GROUP BY 1
