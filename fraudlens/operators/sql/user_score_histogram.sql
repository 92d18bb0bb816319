-- Equal-width histogram of avg_risk_score over top_users in 50 bins.
-- needs: top_risk_users
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_low, CASE WHEN bin = nb THEN hi ELSE lo + bin * w END AS bin_high,
       (SELECT count(*) FROM top_users x WHERE x.avg_risk_score IS NOT NULL
          AND CASE WHEN hi > lo THEN least(floor((x.avg_risk_score - lo) / w) + 1, nb) ELSE 1 END = bin) AS row_count
FROM (
  SELECT lo, hi, nb, (hi - lo) / nb AS w, unnest(generate_series(1, nb)) AS bin
  FROM (
    SELECT min(avg_risk_score) AS lo, max(avg_risk_score) AS hi, CASE WHEN max(avg_risk_score) > min(avg_risk_score) THEN 50 ELSE 1 END AS nb,
           count(avg_risk_score) AS n
    FROM top_users
  )
  WHERE n > 0
)
