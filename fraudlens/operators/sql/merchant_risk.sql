-- Alert volume, rate and mean score per normalized merchant name.
-- needs: risk_scores
SELECT lower(trim(regexp_replace(merchant_name, ' +', ' ', 'g'))) AS merchant,
       count(*) AS payments, count(DISTINCT user_id) AS cards,
       count(*) FILTER (WHERE detected_fraud) AS alerts,
       count(*) FILTER (WHERE detected_fraud AND labeled_fraud) AS confirmed_alerts,
       CAST(count(*) FILTER (WHERE detected_fraud) AS DOUBLE) / count(*) AS alert_rate,
       sum(amount) AS amount, avg(risk_score) AS avg_risk_score
FROM scores
GROUP BY 1
