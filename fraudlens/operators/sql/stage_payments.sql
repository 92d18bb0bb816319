-- Staged payments, as stored.
-- needs: staged_payments
SELECT * FROM staged
