-- Queue size and reviewed, confirmed and false-positive counts over all decisions.
-- needs: triage_queue, latest_status
SELECT (SELECT count(*) FROM queue) AS alerts_in_queue,
       count(*) FILTER (WHERE disposition <> 'NEW') AS reviewed,
       count(*) FILTER (WHERE disposition = 'CONFIRMED_FRAUD') AS confirmed,
       count(*) FILTER (WHERE disposition = 'FALSE_POSITIVE') AS false_positives
FROM latest
