-- Equal-width histogram of z_score over top_drift in 50 bins.
-- needs: top_drift_alerts
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_low, CASE WHEN bin = nb THEN hi ELSE lo + bin * w END AS bin_high,
       (SELECT count(*) FROM top_drift x WHERE x.z_score IS NOT NULL
          AND CASE WHEN hi > lo THEN least(floor((x.z_score - lo) / w) + 1, nb) ELSE 1 END = bin) AS row_count
FROM (
  SELECT lo, hi, nb, (hi - lo) / nb AS w, unnest(generate_series(1, nb)) AS bin
  FROM (
    SELECT min(z_score) AS lo, max(z_score) AS hi, CASE WHEN max(z_score) > min(z_score) THEN 50 ELSE 1 END AS nb,
           count(z_score) AS n
    FROM top_drift
  )
  WHERE n > 0
)
