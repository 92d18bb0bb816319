-- End-of-run summary.
-- needs: risk_scores, user_risk_profiles
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE detected_fraud) AS flagged,
       count(*) FILTER (WHERE risk_tier = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE risk_tier = 'HIGH') AS high_risk,
       count(*) FILTER (WHERE flag_impossible_travel) AS travel_flags,
       count(*) FILTER (WHERE flag_velocity_spike) AS velocity_flags,
       count(*) FILTER (WHERE flag_behavioral_drift) AS drift_flags,
       (SELECT count(*) FROM profiles WHERE user_risk_tier IN ('CRITICAL', 'HIGH')) AS users_at_risk,
       CASE WHEN count(*) > 0 THEN floor(100.0 * count(*) FILTER (WHERE detected_fraud) / count(*) * 100 + 0.5 + 1e-7) / 100 + 0.0 END
         AS detection_rate_pct
FROM scores
