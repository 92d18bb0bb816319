-- Rows written per exported result table.
-- needs: fraud_attribution, user_risk_profiles, model_evaluation, threshold_calibration
SELECT 'risk_scores' AS table_name, (SELECT count(*) FROM scores) AS row_count
UNION ALL SELECT 'fraud_attribution', (SELECT count(*) FROM alerts)
UNION ALL SELECT 'user_risk_profiles', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'model_evaluation', (SELECT count(*) FROM evaluation)
UNION ALL SELECT 'threshold_calibration', (SELECT count(*) FROM calibration)
