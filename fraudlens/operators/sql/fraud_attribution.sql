-- Detected payments with their primary cause and label outcome.
-- needs: risk_scores
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_name, merchant_category,
       city, country, latitude, longitude, risk_score, risk_tier,
       flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift,
       CASE WHEN flag_impossible_travel AND flag_velocity_spike THEN 'MULTI: Travel + Velocity'
            WHEN flag_impossible_travel AND flag_behavioral_drift THEN 'MULTI: Travel + Drift'
            WHEN flag_velocity_spike AND flag_behavioral_drift THEN 'MULTI: Velocity + Drift'
            WHEN flag_impossible_travel THEN 'Impossible Travel'
            WHEN flag_velocity_spike THEN 'Velocity Spike'
            WHEN flag_behavioral_drift THEN 'Behavioral Drift' END AS primary_fraud_attribution,
       ground_speed_mph, distance_miles, time_gap_hours, prev_city, txn_count_60s, z_score,
       rolling_avg_30d, labeled_fraud, labeled_fraud_type,
       CASE WHEN labeled_fraud THEN 'TRUE_POSITIVE' WHEN NOT labeled_fraud THEN 'FALSE_POSITIVE'
            ELSE 'UNKNOWN' END AS detection_accuracy
FROM scores
WHERE detected_fraud
