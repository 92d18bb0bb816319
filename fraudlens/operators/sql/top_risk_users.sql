-- The 500 riskiest card holders.
-- needs: user_risk_profiles
SELECT user_id, home_city, home_country, user_risk_tier, total_transactions,
       sign(total_spend) * floor(abs(total_spend) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS total_spend,
       impossible_travel_count, velocity_spike_count, behavioral_drift_count, total_flags,
       floor(avg_risk_score * 10 + 0.5 + 1e-7) / 10 + 0.0 AS avg_risk_score,
       max_risk_score, fraud_rate_pct
FROM profiles
ORDER BY max_risk_score DESC, total_flags DESC, user_id
LIMIT 500
