-- Rows written per result table of the batch build.
-- needs: fraud_attribution, user_risk_profiles, model_evaluation, threshold_calibration
SELECT 'travel_detector' AS table_name, (SELECT count(*) FROM detected) AS row_count
UNION ALL SELECT 'velocity_detector', (SELECT count(*) FROM detected)
UNION ALL SELECT 'drift_detector', (SELECT count(*) FROM detected)
UNION ALL SELECT 'risk_scores', (SELECT count(*) FROM scores)
UNION ALL SELECT 'fraud_attribution', (SELECT count(*) FROM alerts)
UNION ALL SELECT 'user_risk_profiles', (SELECT count(*) FROM profiles)
UNION ALL SELECT 'model_evaluation', (SELECT count(*) FROM evaluation)
UNION ALL SELECT 'threshold_calibration', (SELECT count(*) FROM calibration)
