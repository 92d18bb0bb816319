-- Raw payment rows without an amount.
SELECT * FROM payments WHERE amount IS NULL
