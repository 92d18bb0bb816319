-- Miles from the card's previous payment.
-- needs: detectors
SELECT transaction_id, user_id, latitude, longitude, prev_latitude, prev_longitude, distance_miles
FROM detected
