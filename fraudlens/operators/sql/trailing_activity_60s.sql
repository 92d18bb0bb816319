-- Trailing 60-second activity per payment; mean rounded half away from zero.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, txn_count_60s, amount_sum_60s,
       sign(avg_60s_raw) * floor(abs(avg_60s_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS amount_avg_60s
FROM detected
