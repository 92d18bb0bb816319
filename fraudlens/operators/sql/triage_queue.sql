-- The first 100 CRITICAL alerts by score.
-- needs: fraud_attribution
SELECT transaction_id, user_id, transaction_timestamp,
       sign(amount) * floor(abs(amount) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS amount,
       merchant_name, merchant_category, city, country, risk_score, risk_tier,
       primary_fraud_attribution,
       floor(ground_speed_mph + 0.5 + 1e-7) + 0.0 AS ground_speed_mph,
       txn_count_60s,
       sign(z_score) * floor(abs(z_score) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS z_score,
       detection_accuracy
FROM alerts WHERE risk_tier = 'CRITICAL'
ORDER BY risk_score DESC, transaction_id
LIMIT 100
