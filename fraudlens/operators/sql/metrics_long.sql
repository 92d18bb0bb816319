-- Per-archetype precision, recall and F1 as long rows.
-- needs: model_evaluation
SELECT archetype, 'Precision' AS metric, precision_score AS value FROM evaluation WHERE archetype <> 'OVERALL'
UNION ALL SELECT archetype, 'Recall', recall_score FROM evaluation WHERE archetype <> 'OVERALL'
UNION ALL SELECT archetype, 'F1', f1_score FROM evaluation WHERE archetype <> 'OVERALL'
