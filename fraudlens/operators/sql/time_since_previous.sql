-- Hours since the card's previous payment.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, time_gap_hours FROM detected
