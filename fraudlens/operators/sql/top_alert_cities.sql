-- The ten (city, country) groups with the most alerts.
-- needs: fraud_attribution
SELECT city, country, count(*) AS fraud_count,
       floor(avg(risk_score) * 10 + 0.5 + 1e-7) / 10 + 0.0 AS avg_risk
FROM alerts GROUP BY city, country
ORDER BY fraud_count DESC, city ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10
