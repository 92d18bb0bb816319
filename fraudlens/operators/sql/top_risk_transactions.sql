-- The 100 highest-scoring detected payments.
-- needs: risk_scores
SELECT * FROM scores WHERE detected_fraud ORDER BY risk_score DESC, transaction_id LIMIT 100
