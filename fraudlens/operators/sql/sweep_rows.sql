-- Prediction and truth of every payment at every threshold of every detector.
-- needs: detectors
SELECT transaction_timestamp, 'IMPOSSIBLE_TRAVEL' AS archetype, CAST(t AS DOUBLE) AS threshold_value, 'mph' AS threshold_unit,
       coalesce(ground_speed_mph > t, false) AS pred, is_fraud AND fraud_type = 'impossible_travel' AS truth
FROM detected, unnest([200, 300, 400, 500, 600, 700, 800]) AS g(t)
UNION ALL
SELECT transaction_timestamp, 'VELOCITY_SPIKE', CAST(t AS DOUBLE), 'txn_count_60s',
       coalesce(txn_count_60s >= t, false), is_fraud AND fraud_type = 'velocity_spike'
FROM detected, unnest([3, 5, 7, 8, 10, 12, 15, 20]) AS g(t)
UNION ALL
SELECT transaction_timestamp, 'BEHAVIORAL_DRIFT', CAST(t AS DOUBLE), 'z_score_sigma',
       coalesce(abs(sign(z_raw) * floor(abs(z_raw) * 10000 + 0.5 + 1e-7) / 10000) > t, false),
       is_fraud AND fraud_type = 'behavioral_drift'
FROM detected, unnest([1.5, 2, 2.5, 3, 3.5, 4, 5]) AS g(t)
