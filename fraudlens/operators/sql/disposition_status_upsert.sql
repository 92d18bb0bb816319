-- The status table after merging every batch of decisions.
-- needs: latest_status
SELECT transaction_id, decision_seq, disposition, decided_at, analyst_id FROM latest
