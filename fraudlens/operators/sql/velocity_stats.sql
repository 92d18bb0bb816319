-- Summary of velocity alerts.
-- needs: fraud_attribution
SELECT count(*) AS total_flags,
       floor(avg(txn_count_60s) * 10 + 0.5 + 1e-7) / 10 + 0.0 AS avg_burst_size,
       sign(avg(amount)) * floor(abs(avg(amount)) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS avg_amount
FROM alerts WHERE flag_velocity_spike
