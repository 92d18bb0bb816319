-- Drift detector table: stored baseline at 2 places, z at 4.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_category, city, country,
       is_fraud, fraud_type,
       sign(avg_raw) * floor(abs(avg_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_avg_30d,
       sign(std_raw) * floor(abs(std_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_std_30d,
       txn_count_30d,
       sign(z_raw) * floor(abs(z_raw) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS z_score,
       flag_behavioral_drift
FROM detected
