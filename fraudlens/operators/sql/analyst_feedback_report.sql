-- Alerts per detector by the analysts' latest decisions.
-- needs: risk_scores, latest_status
SELECT archetype, count(*) FILTER (WHERE alert) AS alerts,
       count(*) FILTER (WHERE alert AND status = 'CONFIRMED_FRAUD') AS confirmed,
       count(*) FILTER (WHERE alert AND status = 'FALSE_POSITIVE') AS rejected,
       count(*) FILTER (WHERE alert AND status NOT IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE')) AS open_alerts,
       count(*) FILTER (WHERE alert AND status = 'CONFIRMED_FRAUD')
         / nullif(count(*) FILTER (WHERE alert AND status IN ('CONFIRMED_FRAUD', 'FALSE_POSITIVE')), 0) AS precision_score,
       CASE WHEN archetype = 'OVERALL' THEN count(*) FILTER (WHERE NOT alert AND status = 'CONFIRMED_FRAUD') END AS missed_frauds
FROM (
  SELECT coalesce(disposition, 'NEW') AS status,
         unnest(['OVERALL', 'IMPOSSIBLE_TRAVEL', 'VELOCITY_SPIKE', 'BEHAVIORAL_DRIFT']) AS archetype,
         unnest([detected_fraud, flag_impossible_travel, flag_velocity_spike, flag_behavioral_drift]) AS alert
  FROM scores LEFT JOIN latest USING (transaction_id)
)
GROUP BY archetype
