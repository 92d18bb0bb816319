-- The 500 fastest travel alerts.
-- needs: fraud_attribution
SELECT transaction_id, user_id, transaction_timestamp, amount, city, prev_city,
       floor(distance_miles * 10 + 0.5 + 1e-7) / 10 + 0.0 AS distance_miles,
       floor(ground_speed_mph + 0.5 + 1e-7) + 0.0 AS ground_speed_mph,
       floor(time_gap_hours * 60 * 10 + 0.5 + 1e-7) / 10 + 0.0 AS time_gap_minutes,
       risk_score
FROM alerts WHERE flag_impossible_travel
ORDER BY 8 DESC, transaction_id
LIMIT 500
