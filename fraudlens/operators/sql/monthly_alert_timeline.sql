-- Alerts per calendar month and attribution.
-- needs: fraud_attribution
SELECT date_trunc('month', transaction_timestamp)::TIMESTAMP AS month, primary_fraud_attribution AS archetype,
       count(*) AS alert_count
FROM alerts GROUP BY 1, 2
