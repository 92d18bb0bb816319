-- Per merchant: payments made in the 30 days before the card's first fraud.
-- needs: staged_payments
SELECT lower(trim(regexp_replace(merchant_name, ' +', ' ', 'g'))) AS merchant, count(*) AS payments,
       count(*) FILTER (WHERE exposed) AS exposed_payments,
       count(*) FILTER (WHERE exposed) / count(*) AS exposed_share,
       count(DISTINCT user_id) FILTER (WHERE exposed) AS exposed_cards
FROM (
  SELECT s.*, transaction_timestamp < t AND transaction_timestamp >= t - INTERVAL 30 DAY AS exposed
  FROM staged s LEFT JOIN (SELECT user_id, min(transaction_timestamp) AS t FROM staged WHERE is_fraud GROUP BY 1) USING (user_id)
)
WHERE trim(merchant_name) <> ''
GROUP BY 1
