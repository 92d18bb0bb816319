-- A card's alerts with at most an hour from one to the next, as one incident.
-- needs: fraud_attribution, latest_status
SELECT user_id, min(transaction_timestamp) AS incident_start, max(transaction_timestamp) AS incident_end,
       count(*) AS alert_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE flag_impossible_travel) AS travel_alerts,
       count(*) FILTER (WHERE flag_velocity_spike) AS velocity_alerts,
       count(*) FILTER (WHERE flag_behavioral_drift) AS drift_alerts,
       max(risk_score) AS max_risk_score, arg_max(risk_tier, risk_score) AS risk_tier,
       count(*) FILTER (WHERE disposition <> 'NEW') AS reviewed_alerts
FROM (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 3600000000)
              OVER (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id) AS incident
  FROM (
    SELECT a.*, l.disposition, epoch_us(a.transaction_timestamp) - lag(epoch_us(a.transaction_timestamp))
             OVER (PARTITION BY a.user_id ORDER BY a.transaction_timestamp, a.transaction_id) AS gap
    FROM alerts a LEFT JOIN latest l ON l.transaction_id = a.transaction_id
  )
)
GROUP BY user_id, incident
