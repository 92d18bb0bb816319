-- Detected payments per tier.
-- needs: risk_scores
SELECT risk_tier, count(*) AS alert_count FROM scores WHERE detected_fraud GROUP BY 1
