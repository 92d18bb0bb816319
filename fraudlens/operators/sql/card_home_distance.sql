-- Per card with a profile: payments, payments over 100 miles from home, share, farthest distance.
-- needs: staged_payments
SELECT user_id, home_city, home_country, count(*) AS payments,
       count(*) FILTER (WHERE d > 100) AS away_payments,
       CAST(count(*) FILTER (WHERE d > 100) AS DOUBLE) / count(*) AS away_share,
       max(d) AS max_distance_miles
FROM (
  SELECT user_id, home_city, home_country, 3959.0 * 2 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS d
  FROM (
    SELECT s.user_id, c.home_city, c.home_country,
           pow(sin(radians(s.latitude - c.home_lat) / 2), 2)
             + cos(radians(c.home_lat)) * cos(radians(s.latitude))
               * pow(sin(radians(s.longitude - c.home_lon) / 2), 2) AS a
    FROM staged s JOIN cardholders c ON c.user_id = s.user_id
  )
)
GROUP BY 1, 2, 3
