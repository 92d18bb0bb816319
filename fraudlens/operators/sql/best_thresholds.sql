-- Each archetype's threshold with the highest F1, ties to the smaller threshold.
-- needs: threshold_calibration
SELECT archetype, threshold_value, threshold_unit, tp, fp, fn, precision_score, recall_score, f1_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY archetype ORDER BY f1_score DESC, threshold_value) AS rn
  FROM calibration
)
WHERE rn = 1
