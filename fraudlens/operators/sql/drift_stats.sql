-- Summary of drift alerts.
-- needs: fraud_attribution
SELECT count(*) AS total_flags,
       sign(avg(z_score)) * floor(abs(avg(z_score)) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS avg_z_score,
       sign(max(z_score)) * floor(abs(max(z_score)) * 100 + 0.5 + 1e-7) / 100 + 0.0 AS max_z_score
FROM alerts WHERE flag_behavioral_drift
