-- Precision, recall, F1, accuracy and false-positive rate, 6 places.
-- needs: risk_scores
SELECT archetype, CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(fn AS BIGINT) AS false_negatives, CAST(tn AS BIGINT) AS true_negatives,
       CAST(tp + fp + fn + tn AS BIGINT) AS total_samples,
       floor(p * 1000000 + 0.5 + 1e-7) / 1000000 + 0.0 AS precision_score,
       floor(r * 1000000 + 0.5 + 1e-7) / 1000000 + 0.0 AS recall_score,
       floor((CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) * 1000000 + 0.5 + 1e-7) / 1000000 + 0.0 AS f1_score,
       CASE WHEN tp + fp + fn + tn > 0
            THEN floor((tp + tn) / (tp + fp + fn + tn) * 1000000 + 0.5 + 1e-7) / 1000000 + 0.0 END AS accuracy,
       floor((CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END) * 1000000 + 0.5 + 1e-7) / 1000000 + 0.0
         AS false_positive_rate
FROM (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM (
    SELECT archetype,
           CAST(count(*) FILTER (WHERE pred AND act) AS DOUBLE) AS tp,
           CAST(count(*) FILTER (WHERE pred AND NOT act) AS DOUBLE) AS fp,
           CAST(count(*) FILTER (WHERE NOT pred AND act) AS DOUBLE) AS fn,
           CAST(count(*) FILTER (WHERE NOT pred AND NOT act) AS DOUBLE) AS tn
    FROM (
      SELECT 'OVERALL' AS archetype, detected_fraud AS pred, labeled_fraud AS act FROM scores
      UNION ALL SELECT 'IMPOSSIBLE_TRAVEL', flag_impossible_travel, coalesce(labeled_fraud_type = 'impossible_travel', false) FROM scores
      UNION ALL SELECT 'VELOCITY_SPIKE', flag_velocity_spike, coalesce(labeled_fraud_type = 'velocity_spike', false) FROM scores
      UNION ALL SELECT 'BEHAVIORAL_DRIFT', flag_behavioral_drift, coalesce(labeled_fraud_type = 'behavioral_drift', false) FROM scores
    )
    GROUP BY archetype
  )
)
