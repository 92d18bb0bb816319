-- The log plus planted large payments.
-- needs: planted_rows
SELECT * FROM staged UNION ALL SELECT * FROM planted WHERE fraud_type = 'behavioral_drift'
