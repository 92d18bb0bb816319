-- Travel detector table.
-- needs: detectors
SELECT transaction_id, user_id, transaction_timestamp, amount, merchant_category, city, country,
       latitude, longitude, is_fraud, fraud_type, prev_transaction_id, prev_timestamp, prev_city,
       prev_latitude, prev_longitude, time_gap_hours, distance_miles, ground_speed_mph,
       flag_impossible_travel
FROM detected
