-- Card holders per tier, all four tiers.
-- needs: user_risk_profiles
SELECT t.tier AS user_risk_tier, count(p.user_id) AS user_count
FROM (VALUES ('CRITICAL'), ('HIGH'), ('MEDIUM'), ('LOW')) AS t(tier)
LEFT JOIN profiles p ON p.user_risk_tier = t.tier
GROUP BY t.tier
