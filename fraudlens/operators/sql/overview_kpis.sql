-- Headline counts of the scored payments.
-- needs: risk_scores
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE detected_fraud) AS flagged,
       count(*) FILTER (WHERE risk_tier = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE risk_tier = 'HIGH') AS high_risk,
       floor(avg(risk_score) FILTER (WHERE detected_fraud) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS avg_flagged_score
FROM scores
