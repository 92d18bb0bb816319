-- Threshold sweeps of the three detectors stacked; metrics to 4 places.
-- needs: detectors
SELECT archetype, threshold_value, threshold_unit, tp, fp, fn,
       floor(p * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS precision_score,
       floor(r * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS recall_score,
       floor((CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS f1_score
FROM (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM (
    SELECT archetype, threshold_value, threshold_unit,
           count(*) FILTER (WHERE pred AND truth) AS tp,
           count(*) FILTER (WHERE pred AND NOT truth) AS fp,
           count(*) FILTER (WHERE NOT pred AND truth) AS fn
    FROM (
      SELECT 'IMPOSSIBLE_TRAVEL' AS archetype, CAST(t AS DOUBLE) AS threshold_value, 'mph' AS threshold_unit,
             coalesce(ground_speed_mph > t, false) AS pred,
             is_fraud AND fraud_type = 'impossible_travel' AS truth
      FROM detected, unnest([200, 300, 400, 500, 600, 700, 800]) AS g(t)
      UNION ALL
      SELECT 'VELOCITY_SPIKE', CAST(t AS DOUBLE), 'txn_count_60s', coalesce(txn_count_60s >= t, false),
             is_fraud AND fraud_type = 'velocity_spike'
      FROM detected, unnest([3, 5, 7, 8, 10, 12, 15, 20]) AS g(t)
      UNION ALL
      SELECT 'BEHAVIORAL_DRIFT', CAST(t AS DOUBLE), 'z_score_sigma',
             coalesce(abs(sign(z_raw) * floor(abs(z_raw) * 10000 + 0.5 + 1e-7) / 10000) > t, false),
             is_fraud AND fraud_type = 'behavioral_drift'
      FROM detected, unnest([1.5, 2, 2.5, 3, 3.5, 4, 5]) AS g(t)
    )
    GROUP BY archetype, threshold_value, threshold_unit
  )
)
