-- Risk score of every staged payment from the three flags (weights 40/35/25).
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_name, merchant_category,
       city, country, latitude, longitude, is_fraud AS labeled_fraud, fraud_type AS labeled_fraud_type,
       flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift,
       ground_speed_mph, distance_miles, time_gap_hours, prev_city, txn_count_60s, amount_sum_60s,
       sign(z_raw) * floor(abs(z_raw) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS z_score,
       sign(avg_raw) * floor(abs(avg_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_avg_30d,
       sign(std_raw) * floor(abs(std_raw) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_std_30d,
       CAST(least(100, raw_score) AS INTEGER) AS risk_score,
       CASE WHEN raw_score >= 60 THEN 'CRITICAL' WHEN raw_score >= 35 THEN 'HIGH'
            WHEN raw_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       flag_impossible_travel OR flag_velocity_spike OR flag_behavioral_drift AS detected_fraud
FROM (
  SELECT *, CASE WHEN flag_impossible_travel THEN 40 ELSE 0 END
          + CASE WHEN flag_velocity_spike THEN 35 ELSE 0 END
          + CASE WHEN flag_behavioral_drift THEN 25 ELSE 0 END AS raw_score
  FROM detected
)
