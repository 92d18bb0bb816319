-- The log plus planted travel pairs.
-- needs: planted_rows
SELECT * FROM staged UNION ALL SELECT * FROM planted WHERE fraud_type = 'impossible_travel'
