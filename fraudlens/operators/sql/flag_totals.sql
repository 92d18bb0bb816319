-- Flag totals over the 500 riskiest card holders.
-- needs: top_risk_users
SELECT 'Impossible Travel' AS archetype, CAST(coalesce(sum(impossible_travel_count), 0) AS BIGINT) AS flag_count FROM top_users
UNION ALL SELECT 'Velocity Spike', CAST(coalesce(sum(velocity_spike_count), 0) AS BIGINT) FROM top_users
UNION ALL SELECT 'Behavioral Drift', CAST(coalesce(sum(behavioral_drift_count), 0) AS BIGINT) FROM top_users
