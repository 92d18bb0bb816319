-- One risk profile per card holder with scored payments.
-- needs: risk_scores
SELECT u.user_id, c.home_city, c.home_country,
       CASE WHEN max_risk_score >= 60 THEN 'CRITICAL' WHEN max_risk_score >= 35 THEN 'HIGH'
            WHEN max_risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS user_risk_tier,
       total_transactions, total_spend, impossible_travel_count, velocity_spike_count,
       behavioral_drift_count,
       impossible_travel_count + velocity_spike_count + behavioral_drift_count AS total_flags,
       avg_risk_score, max_risk_score,
       floor(100.0 * detected / total_transactions * 100 + 0.5 + 1e-7) / 100 + 0.0 AS fraud_rate_pct
FROM (
  SELECT user_id, count(*) AS total_transactions, sum(amount) AS total_spend,
         count(*) FILTER (WHERE flag_impossible_travel) AS impossible_travel_count,
         count(*) FILTER (WHERE flag_velocity_spike) AS velocity_spike_count,
         count(*) FILTER (WHERE flag_behavioral_drift) AS behavioral_drift_count,
         avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
         count(*) FILTER (WHERE detected_fraud) AS detected
  FROM scores GROUP BY user_id
) u LEFT JOIN cardholders c ON c.user_id = u.user_id
