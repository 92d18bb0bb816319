-- Each queued alert's latest status, NEW when none.
-- needs: triage_queue, latest_status
SELECT q.transaction_id, coalesce(l.disposition, 'NEW') AS disposition, l.decided_at
FROM queue q LEFT JOIN latest l ON l.transaction_id = q.transaction_id
