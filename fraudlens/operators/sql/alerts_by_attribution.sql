-- Alerts per primary attribution.
-- needs: fraud_attribution
SELECT primary_fraud_attribution, count(*) AS alert_count FROM alerts GROUP BY 1
