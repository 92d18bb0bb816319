-- Scores with weights 60/60/0 and cutoffs 110/35/25.
-- needs: detectors
SELECT transaction_id, flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift,
       CAST(least(100, raw_score) AS INTEGER) AS risk_score,
       CASE WHEN raw_score >= 110 THEN 'CRITICAL' WHEN raw_score >= 35 THEN 'HIGH'
            WHEN raw_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       flag_impossible_travel OR flag_velocity_spike OR flag_behavioral_drift AS detected_fraud
FROM (
  SELECT *, CASE WHEN flag_impossible_travel THEN 60 ELSE 0 END
          + CASE WHEN flag_velocity_spike THEN 60 ELSE 0 END AS raw_score
  FROM detected
)
