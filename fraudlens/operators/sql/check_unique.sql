-- Transaction ids on more than one raw row.
SELECT transaction_id, count(*) AS occurrences FROM payments
WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
