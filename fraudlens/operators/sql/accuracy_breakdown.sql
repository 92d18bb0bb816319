-- Alerts per label outcome.
-- needs: fraud_attribution
SELECT detection_accuracy, count(*) AS alert_count FROM alerts GROUP BY 1
