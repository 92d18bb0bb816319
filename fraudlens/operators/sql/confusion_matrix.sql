-- Confusion counts overall and per archetype.
-- needs: risk_scores
SELECT archetype,
       count(*) FILTER (WHERE pred AND act) AS true_positives,
       count(*) FILTER (WHERE pred AND NOT act) AS false_positives,
       count(*) FILTER (WHERE NOT pred AND act) AS false_negatives,
       count(*) FILTER (WHERE NOT pred AND NOT act) AS true_negatives
FROM (
  SELECT 'OVERALL' AS archetype, detected_fraud AS pred, labeled_fraud AS act FROM scores
  UNION ALL SELECT 'IMPOSSIBLE_TRAVEL', flag_impossible_travel, coalesce(labeled_fraud_type = 'impossible_travel', false) FROM scores
  UNION ALL SELECT 'VELOCITY_SPIKE', flag_velocity_spike, coalesce(labeled_fraud_type = 'velocity_spike', false) FROM scores
  UNION ALL SELECT 'BEHAVIORAL_DRIFT', flag_behavioral_drift, coalesce(labeled_fraud_type = 'behavioral_drift', false) FROM scores
)
GROUP BY archetype
