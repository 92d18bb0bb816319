-- Failures per declared data-quality rule.
-- needs: user_risk_profiles, model_evaluation
SELECT table_name || '.' || column_name || '.' || test AS rule, table_name, column_name, test, failures
FROM (
  SELECT 'payments' AS table_name, 'transaction_id' AS column_name, 'not_null' AS test,
         (SELECT count(*) FROM payments WHERE transaction_id IS NULL) AS failures
  UNION ALL SELECT 'payments', 'user_id', 'not_null', (SELECT count(*) FROM payments WHERE user_id IS NULL)
  UNION ALL SELECT 'payments', 'timestamp', 'not_null', (SELECT count(*) FROM payments WHERE "timestamp" IS NULL)
  UNION ALL SELECT 'payments', 'amount', 'not_null', (SELECT count(*) FROM payments WHERE amount IS NULL)
  UNION ALL SELECT 'payments', 'latitude', 'not_null', (SELECT count(*) FROM payments WHERE latitude IS NULL)
  UNION ALL SELECT 'payments', 'longitude', 'not_null', (SELECT count(*) FROM payments WHERE longitude IS NULL)
  UNION ALL SELECT 'payments', 'transaction_id', 'unique',
    (SELECT count(*) FROM (SELECT transaction_id FROM payments WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'cardholders', 'user_id', 'not_null', (SELECT count(*) FROM cardholders WHERE user_id IS NULL)
  UNION ALL SELECT 'cardholders', 'user_id', 'unique',
    (SELECT count(*) FROM (SELECT user_id FROM cardholders WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dispositions', 'disposition', 'accepted_values',
    (SELECT count(DISTINCT disposition) FROM dispositions
     WHERE disposition NOT IN ('NEW', 'INVESTIGATING', 'CONFIRMED_FRAUD', 'FALSE_POSITIVE', 'ESCALATED'))
  UNION ALL SELECT 'risk_scores', 'transaction_id', 'unique',
    (SELECT count(*) FROM (SELECT transaction_id FROM scores GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'risk_scores', 'risk_tier', 'accepted_values',
    (SELECT count(DISTINCT risk_tier) FROM scores WHERE risk_tier NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW'))
  UNION ALL SELECT 'user_risk_profiles', 'user_id', 'unique',
    (SELECT count(*) FROM (SELECT user_id FROM profiles GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'model_evaluation', 'archetype', 'accepted_values',
    (SELECT count(DISTINCT archetype) FROM evaluation
     WHERE archetype NOT IN ('OVERALL', 'IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT'))
)
