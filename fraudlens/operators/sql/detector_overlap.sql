-- Payments per combination of the three flags, with label counts and fraud rate.
-- needs: risk_scores
SELECT flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift,
       count(*) AS payments, count(labeled_fraud) AS labelled,
       count(*) FILTER (WHERE labeled_fraud) AS fraud,
       CASE WHEN count(labeled_fraud) > 0
            THEN CAST(count(*) FILTER (WHERE labeled_fraud) AS DOUBLE) / count(labeled_fraud) END AS fraud_rate
FROM scores
GROUP BY 1, 2, 3
