-- Each transaction's latest valid decision.
SELECT transaction_id, decision_seq, disposition, decided_at, analyst_id
FROM (
  SELECT transaction_id, decision_seq, upper(trim(disposition)) AS disposition, decided_at, analyst_id,
         row_number() OVER (PARTITION BY transaction_id ORDER BY decision_seq DESC) AS rn
  FROM dispositions
  WHERE upper(trim(disposition)) IN ('NEW', 'INVESTIGATING', 'CONFIRMED_FRAUD', 'FALSE_POSITIVE', 'ESCALATED')
)
WHERE rn = 1
