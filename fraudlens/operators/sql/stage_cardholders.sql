-- Staged card holder profiles: the seven columns unchanged.
SELECT user_id, home_city, home_country, home_lat, home_lon, avg_amount, std_amount FROM cardholders
