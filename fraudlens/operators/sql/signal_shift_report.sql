-- Distance between each month's values and those of all earlier months, per field.
-- needs: risk_scores
SELECT * FROM (
  WITH numbers AS (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month, unnest(['amount', 'ground_speed_mph', 'txn_count_60s', 'z_score']) AS field,
           unnest([amount, ground_speed_mph, txn_count_60s::DOUBLE, z_score]) AS v
    FROM scores
  ), texts AS (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS month, unnest(['merchant_category', 'country']) AS field,
           unnest([merchant_category, country]) AS v
    FROM scores
  ), months AS (SELECT DISTINCT month AS m FROM numbers WHERE month > (SELECT min(month) FROM numbers)),
  nulls AS (
    SELECT month, field, avg((v IS NULL)::INT) AS null_share FROM (SELECT month, field, v::VARCHAR AS v FROM numbers UNION ALL FROM texts) GROUP BY ALL
  ), steps AS (
    SELECT m, field, sum((month = m)::INT) OVER w / nullif(sum((month = m)::INT) OVER a, 0) AS now,
           sum((month < m)::INT) OVER w / nullif(sum((month < m)::INT) OVER a, 0) AS past
    FROM months JOIN numbers ON month <= m WHERE v IS NOT NULL
    WINDOW w AS (PARTITION BY m, field ORDER BY v), a AS (PARTITION BY m, field)
  ), shares AS (
    SELECT m, field, v, sum((month = m)::INT) AS now, sum((month < m)::INT) AS past FROM months JOIN texts ON month <= m WHERE v IS NOT NULL GROUP BY ALL
  ), shifts AS (
    SELECT m, field, max(abs(now - past)) AS shift FROM steps GROUP BY ALL
    UNION ALL
    SELECT m, field, sum(abs(now / n - past / p)) / 2
    FROM (SELECT *, nullif(sum(now) OVER a, 0) AS n, nullif(sum(past) OVER a, 0) AS p FROM shares WINDOW a AS (PARTITION BY m, field)) GROUP BY ALL
  )
  SELECT month, nulls.field, null_share, shift
  FROM nulls JOIN months ON month = m LEFT JOIN shifts ON shifts.m = month AND shifts.field = nulls.field
)
