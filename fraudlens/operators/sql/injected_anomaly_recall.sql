-- Detector evaluation over the log with all planted rows.
-- staged from: injected_log
-- needs: model_evaluation
SELECT * FROM evaluation
