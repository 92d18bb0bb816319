-- Alert volume, rate and mean score per merchant category.
-- needs: risk_scores
SELECT merchant_category, count(*) AS payments,
       count(*) FILTER (WHERE detected_fraud) AS alerts,
       count(*) FILTER (WHERE detected_fraud AND labeled_fraud) AS confirmed_alerts,
       CAST(count(*) FILTER (WHERE detected_fraud) AS DOUBLE) / count(*) AS alert_rate,
       sum(amount) AS amount, avg(risk_score) AS avg_risk_score
FROM scores
GROUP BY 1
