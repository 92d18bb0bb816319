-- The 200 largest bursts of velocity alerts by card, city and minute.
-- needs: fraud_attribution
SELECT user_id, min(transaction_timestamp) AS burst_start, count(*) AS txn_count,
       sign(sum(amount)) * floor(abs(sum(amount)) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS total_amount,
       sign(avg(amount)) * floor(abs(avg(amount)) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS avg_amount,
       city, max(risk_score) AS max_risk_score
FROM alerts WHERE flag_velocity_spike
GROUP BY user_id, city, date_trunc('minute', transaction_timestamp)
ORDER BY txn_count DESC, user_id, burst_start, city NULLS LAST
LIMIT 200
