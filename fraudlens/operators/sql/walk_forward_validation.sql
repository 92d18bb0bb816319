-- Per quarter and detector: the threshold with the best F1 on all earlier payments, measured on the quarter.
-- needs: sweep_rows
SELECT * FROM (
WITH quarters AS (SELECT DISTINCT date_trunc('quarter', transaction_timestamp)::DATE AS quarter_start FROM sweeps),
counts AS (
  SELECT quarter_start, archetype, threshold_value, threshold_unit, past,
         count(*) FILTER (WHERE pred AND truth) AS tp,
         count(*) FILTER (WHERE pred AND NOT truth) AS fp,
         count(*) FILTER (WHERE NOT pred AND truth) AS fn
  FROM (SELECT *, transaction_timestamp < quarter_start AS past
        FROM sweeps JOIN quarters ON transaction_timestamp < quarter_start + INTERVAL 3 MONTH)
  GROUP BY ALL
),
metrics AS (
  SELECT *, floor(p * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS precision_score,
         floor(r * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS recall_score,
         floor((CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) * 10000 + 0.5 + 1e-7) / 10000 + 0.0 AS f1_score
  FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r FROM counts)
),
best AS (
  SELECT quarter_start, archetype, threshold_value, f1_score AS train_f1_score
  FROM metrics WHERE past
  QUALIFY row_number() OVER (PARTITION BY quarter_start, archetype ORDER BY f1_score DESC, threshold_value) = 1
)
SELECT quarter_start, archetype, threshold_value, threshold_unit, train_f1_score, tp, fp, fn, precision_score, recall_score, f1_score
FROM best JOIN metrics USING (quarter_start, archetype, threshold_value)
WHERE NOT past
)
