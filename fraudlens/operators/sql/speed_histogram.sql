-- Equal-width histogram of ground_speed_mph over top_travel in 50 bins.
-- needs: top_travel_alerts
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_low, CASE WHEN bin = nb THEN hi ELSE lo + bin * w END AS bin_high,
       (SELECT count(*) FROM top_travel x WHERE x.ground_speed_mph IS NOT NULL
          AND CASE WHEN hi > lo THEN least(floor((x.ground_speed_mph - lo) / w) + 1, nb) ELSE 1 END = bin) AS row_count
FROM (
  SELECT lo, hi, nb, (hi - lo) / nb AS w, unnest(generate_series(1, nb)) AS bin
  FROM (
    SELECT min(ground_speed_mph) AS lo, max(ground_speed_mph) AS hi, CASE WHEN max(ground_speed_mph) > min(ground_speed_mph) THEN 50 ELSE 1 END AS nb,
           count(ground_speed_mph) AS n
    FROM top_travel
  )
  WHERE n > 0
)
