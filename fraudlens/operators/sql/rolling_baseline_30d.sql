-- 30-day spend baseline before each payment, unrounded.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, txn_count_30d,
       avg_raw AS rolling_avg_30d, std_raw AS rolling_std_30d
FROM detected
