-- Latest status per decided transaction, as exported.
-- needs: latest_status
SELECT transaction_id, disposition FROM latest
