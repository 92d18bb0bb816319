-- Queue with evidence and current status.
-- needs: triage_queue, latest_status
SELECT q.*,
       nullif(concat_ws(' · ',
         CASE WHEN ground_speed_mph <> 0 THEN 'Ground Speed: ' || format('{:,}', CAST(ground_speed_mph AS BIGINT)) || ' mph' END,
         CASE WHEN txn_count_60s <> 0 THEN 'Burst: ' || txn_count_60s || ' txns/60s' END,
         CASE WHEN z_score <> 0 THEN 'Z-Score: ' || printf('%.2f', z_score) || 'σ' END), '') AS evidence,
       coalesce(l.disposition, 'NEW') AS disposition
FROM queue q LEFT JOIN latest l ON l.transaction_id = q.transaction_id
