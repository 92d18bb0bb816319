-- Failures per rule over the result tables.
-- needs: fraud_attribution, user_risk_profiles, model_evaluation, threshold_calibration
SELECT table_name || '.' || column_name || '.' || test AS rule, table_name, column_name, test, checked_rows, failures
FROM (
  SELECT table_name, unnest(names) AS column_name, 'not_null' AS test, n AS checked_rows, n - unnest(filled) AS failures
  FROM (
    SELECT 'travel_detector' AS table_name, count(*) AS n, ['transaction_id', 'flag_impossible_travel'] AS names,
           [count(transaction_id), count(flag_impossible_travel)] AS filled FROM detected
    UNION ALL SELECT 'velocity_detector', count(*), ['transaction_id', 'flag_velocity_spike'],
           [count(transaction_id), count(flag_velocity_spike)] FROM detected
    UNION ALL SELECT 'drift_detector', count(*), ['transaction_id', 'flag_behavioral_drift'],
           [count(transaction_id), count(flag_behavioral_drift)] FROM detected
    UNION ALL SELECT 'risk_scores', count(*), ['transaction_id', 'risk_score', 'risk_tier'],
           [count(transaction_id), count(risk_score), count(risk_tier)] FROM scores
    UNION ALL SELECT 'fraud_attribution', count(*), ['transaction_id', 'primary_fraud_attribution'],
           [count(transaction_id), count(primary_fraud_attribution)] FROM alerts
    UNION ALL SELECT 'user_risk_profiles', count(*), ['user_id', 'user_risk_tier'],
           [count(user_id), count(user_risk_tier)] FROM profiles
    UNION ALL SELECT 'model_evaluation', count(*), ['archetype', 'precision_score', 'recall_score', 'f1_score'],
           [count(archetype), count(precision_score), count(recall_score), count(f1_score)] FROM evaluation
    UNION ALL SELECT 'threshold_calibration', count(*), ['archetype', 'threshold_value'],
           [count(archetype), count(threshold_value)] FROM calibration
  )
  UNION ALL SELECT 'model_evaluation', 'archetype', 'unique', count(*), count(*) - count(DISTINCT archetype) FROM evaluation
  UNION ALL SELECT 'user_risk_profiles', 'user_risk_tier', 'accepted_values', count(*),
         count(DISTINCT user_risk_tier) FILTER (WHERE user_risk_tier NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')) FROM profiles
)
