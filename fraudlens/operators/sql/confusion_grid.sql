-- The overall confusion matrix as four cells.
-- needs: model_evaluation
SELECT 'Actual Fraud' AS actual, 'Predicted Fraud' AS predicted, true_positives AS cell_count FROM evaluation WHERE archetype = 'OVERALL'
UNION ALL SELECT 'Actual Fraud', 'Predicted Legit', false_negatives FROM evaluation WHERE archetype = 'OVERALL'
UNION ALL SELECT 'Actual Legit', 'Predicted Fraud', false_positives FROM evaluation WHERE archetype = 'OVERALL'
UNION ALL SELECT 'Actual Legit', 'Predicted Legit', true_negatives FROM evaluation WHERE archetype = 'OVERALL'
