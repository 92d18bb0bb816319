-- Equal-width histogram of txn_count over bursts in 30 bins.
-- needs: velocity_bursts
SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS bin_low, CASE WHEN bin = nb THEN hi ELSE lo + bin * w END AS bin_high,
       (SELECT count(*) FROM bursts x WHERE x.txn_count IS NOT NULL
          AND CASE WHEN hi > lo THEN least(floor((x.txn_count - lo) / w) + 1, nb) ELSE 1 END = bin) AS row_count
FROM (
  SELECT lo, hi, nb, (hi - lo) / nb AS w, unnest(generate_series(1, nb)) AS bin
  FROM (
    SELECT min(txn_count) AS lo, max(txn_count) AS hi, CASE WHEN max(txn_count) > min(txn_count) THEN 30 ELSE 1 END AS nb,
           count(txn_count) AS n
    FROM bursts
  )
  WHERE n > 0
)
