-- Rows planted by the three injectors, each selected from the staged payments.
-- needs: staged_payments
SELECT * FROM (
  SELECT s.transaction_id || leg.suffix AS transaction_id, s.user_id,
         s.transaction_timestamp + to_minutes(CAST(leg.minutes AS BIGINT)) AS transaction_timestamp,
         CAST(10 + s.n % 1991 AS DOUBLE) AS amount, s.merchant_name, s.merchant_category,
         c.city, c.country, c.latitude, c.longitude, true AS is_fraud, 'impossible_travel' AS fraud_type
  FROM (SELECT *, ('0x' || right(transaction_id, 8))::UBIGINT AS n FROM staged
        WHERE regexp_matches(transaction_id, '[0-9a-fA-F]{8}$')) s
  JOIN city_pairs p ON p.pair_id = 1 + s.n % 12
  CROSS JOIN LATERAL (SELECT '-t1' AS suffix, p.origin_city AS leg_city, 0 AS minutes
                      UNION ALL SELECT '-t2', p.dest_city, 2 + s.n % 9) leg
  JOIN cities c ON c.city = leg.leg_city
  WHERE s.n % 97 = 0
  UNION ALL
  SELECT s.transaction_id || '-b' || lpad(CAST(i AS VARCHAR), 2, '0'), s.user_id,
         s.transaction_timestamp + to_seconds(CAST(3600 + 2 * greatest(i, 1) AS BIGINT)),
         CAST(1 + (s.n + 37 * i) % 200 AS DOUBLE) / 100, s.merchant_name, s.merchant_category,
         s.city, s.country, s.latitude, s.longitude, true, 'velocity_spike'
  FROM (SELECT *, ('0x' || right(transaction_id, 8))::UBIGINT AS n FROM staged
        WHERE regexp_matches(transaction_id, '[0-9a-fA-F]{8}$')) s,
       range(0, 21) AS r(i)
  WHERE s.n % 211 = 1 AND i < 10 + s.n % 11
  UNION ALL
  SELECT s.transaction_id || '-d', s.user_id, s.transaction_timestamp + INTERVAL 30 MINUTE,
         floor(greatest(500, h.avg_amount + (3.5 + 0.5 * (s.n % 10)) * h.std_amount) * 100 + 0.5 + 1e-7) / 100,
         s.merchant_name, s.merchant_category, s.city, s.country, s.latitude, s.longitude, true, 'behavioral_drift'
  FROM (SELECT *, ('0x' || right(transaction_id, 8))::UBIGINT AS n FROM staged
        WHERE regexp_matches(transaction_id, '[0-9a-fA-F]{8}$')) s
  JOIN cardholders h ON h.user_id = s.user_id
  WHERE s.n % 89 = 2 AND h.avg_amount IS NOT NULL AND h.std_amount IS NOT NULL
)
