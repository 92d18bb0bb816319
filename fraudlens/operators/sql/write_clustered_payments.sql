-- The clustered table holds exactly the staged payments.
-- needs: staged_payments
SELECT * FROM staged
