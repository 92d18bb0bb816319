-- Summary of travel alerts.
-- needs: fraud_attribution
SELECT count(*) AS total_flags,
       floor(avg(ground_speed_mph) + 0.5 + 1e-7) + 0.0 AS avg_speed,
       floor(max(ground_speed_mph) + 0.5 + 1e-7) + 0.0 AS max_speed,
       floor(avg(distance_miles) + 0.5 + 1e-7) + 0.0 AS avg_distance
FROM alerts WHERE flag_impossible_travel
