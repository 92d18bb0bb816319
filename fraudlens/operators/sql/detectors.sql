-- All detector measures per staged payment, with plain per-card windows.
-- needs: staged_payments
-- Reads the CTE "staged". Frames: recent [t - 60 s, t]; baseline [t - 30 d, t - 1 s].
SELECT *,
       CASE WHEN time_gap_hours > 0 THEN distance_miles / time_gap_hours END AS ground_speed_mph,
       coalesce(CASE WHEN time_gap_hours > 0 THEN distance_miles / time_gap_hours END > 500, false)
         AS flag_impossible_travel,
       txn_count_60s >= 10 AS flag_velocity_spike,
       CASE WHEN txn_count_30d >= 5 AND std_raw > 0 THEN (amount - avg_raw) / std_raw END AS z_raw,
       coalesce(abs(CASE WHEN txn_count_30d >= 5 AND std_raw > 0 THEN (amount - avg_raw) / std_raw END) > 3, false)
         AS flag_behavioral_drift
FROM (
  SELECT *,
         CASE WHEN prev_us IS NOT NULL THEN (us - prev_us) / 3600000000.0 END AS time_gap_hours,
         3959.0 * 2 * asin(sqrt(least_a)) AS distance_miles
  FROM (
    SELECT *,
           CASE WHEN a > 1 THEN 1.0 ELSE a END AS least_a
    FROM (
      SELECT *,
             pow(sin(radians(latitude - prev_latitude) / 2), 2)
               + cos(radians(prev_latitude)) * cos(radians(latitude))
                 * pow(sin(radians(longitude - prev_longitude) / 2), 2) AS a
      FROM (
        SELECT s.*, epoch_us(transaction_timestamp) AS us,
               lag(transaction_id) OVER w AS prev_transaction_id,
               lag(transaction_timestamp) OVER w AS prev_timestamp,
               lag(city) OVER w AS prev_city,
               lag(latitude) OVER w AS prev_latitude,
               lag(longitude) OVER w AS prev_longitude,
               lag(epoch_us(transaction_timestamp)) OVER w AS prev_us,
               count(*) OVER r60 AS txn_count_60s,
               sum(amount) OVER r60 AS amount_sum_60s,
               avg(amount) OVER r60 AS avg_60s_raw,
               count(*) OVER r30 AS txn_count_30d,
               avg(amount) OVER r30 AS avg_raw,
               stddev_pop(amount) OVER r30 AS std_raw
        FROM staged s
        WINDOW w AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id),
               r60 AS (PARTITION BY user_id ORDER BY epoch_us(transaction_timestamp)
                       RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW),
               r30 AS (PARTITION BY user_id ORDER BY epoch_us(transaction_timestamp)
                       RANGE BETWEEN 2592000000000 PRECEDING AND 1000000 PRECEDING)
      )
    )
  )
)
