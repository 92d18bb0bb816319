-- Staged payments joined to detector tables stored for payments before 2025-07-01.
-- needs: detectors
SELECT s.transaction_id, s.user_id, s.transaction_timestamp, s.amount, s.merchant_name, s.merchant_category,
       s.city, s.country, s.latitude, s.longitude, s.is_fraud AS labeled_fraud, s.fraud_type AS labeled_fraud_type,
       coalesce(d.flag_impossible_travel, false) AS flag_impossible_travel,
       coalesce(d.flag_velocity_spike, false) AS flag_velocity_spike,
       coalesce(d.flag_behavioral_drift, false) AS flag_behavioral_drift,
       d.ground_speed_mph, d.distance_miles, d.time_gap_hours, d.prev_city, d.txn_count_60s, d.amount_sum_60s,
       sign(d.z_raw) * floor(abs(d.z_raw) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS z_score,
       sign(d.avg_raw) * floor(abs(d.avg_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_avg_30d,
       sign(d.std_raw) * floor(abs(d.std_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_std_30d
FROM staged s
LEFT JOIN (SELECT * FROM detected WHERE transaction_timestamp < TIMESTAMP '2025-07-01 00:00:00') d
  ON d.transaction_id = s.transaction_id
