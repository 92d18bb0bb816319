-- The 500 drift alerts with the highest signed z.
-- needs: fraud_attribution
SELECT transaction_id, user_id, transaction_timestamp,
       sign(amount) * floor(abs(amount) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS amount,
       sign(rolling_avg_30d) * floor(abs(rolling_avg_30d) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS rolling_avg_30d,
       sign(z_score) * floor(abs(z_score) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS z_score,
       merchant_category, city, risk_score
FROM alerts WHERE flag_behavioral_drift
ORDER BY 6 DESC, transaction_id
LIMIT 500
