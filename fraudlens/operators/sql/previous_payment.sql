-- Each payment with the card's previous payment.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, prev_transaction_id, prev_timestamp,
       prev_city, prev_latitude, prev_longitude
FROM detected
