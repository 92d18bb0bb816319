-- Decision values outside the five statuses.
SELECT disposition, count(*) AS occurrences FROM dispositions
WHERE disposition IS NOT NULL
  AND disposition NOT IN ('NEW', 'INVESTIGATING', 'CONFIRMED_FRAUD', 'FALSE_POSITIVE', 'ESCALATED')
GROUP BY 1
