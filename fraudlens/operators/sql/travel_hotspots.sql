-- Up to 2,000 travel alert positions.
-- needs: fraud_attribution
SELECT transaction_id, latitude, longitude, city, risk_score, amount
FROM alerts WHERE flag_impossible_travel AND latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY transaction_id LIMIT 2000
