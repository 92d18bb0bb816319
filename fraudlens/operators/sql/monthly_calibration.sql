-- Threshold calibration per calendar month.
-- needs: sweep_rows
SELECT month, archetype, threshold_value, threshold_unit, tp, fp, fn,
       floor(p * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS precision_score,
       floor(r * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS recall_score,
       floor((CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS f1_score
FROM (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM (
    SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month, archetype, threshold_value, threshold_unit,
           count(*) FILTER (WHERE pred AND truth) AS tp,
           count(*) FILTER (WHERE pred AND NOT truth) AS fp,
           count(*) FILTER (WHERE NOT pred AND truth) AS fn
    FROM sweeps
    GROUP BY ALL
  )
)
