-- The log plus planted bursts.
-- needs: planted_rows
SELECT * FROM staged UNION ALL SELECT * FROM planted WHERE fraud_type = 'velocity_spike'
