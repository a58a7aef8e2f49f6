-- Gold usage analytics: growth against the previous month row of the domain, and a tier.
WITH u AS ({usage}), l AS (
  SELECT *, lag(usage_bytes) OVER w AS pb, lag(active_users) OVER w AS pu
  FROM u WINDOW w AS (PARTITION BY domain ORDER BY usage_month)
)
SELECT domain, usage_month, usage_bytes, active_users, mail_count,
  CASE WHEN pb > 0 AND usage_bytes IS NOT NULL THEN
    sign(usage_bytes - pb) * ((abs(CAST(usage_bytes - pb AS HUGEINT)) * 20000 + pb) // (2 * CAST(pb AS HUGEINT))) / 100.0 END AS usage_growth_rate,
  CASE WHEN pu > 0 AND active_users IS NOT NULL THEN
    sign(active_users - pu) * ((abs(CAST(active_users - pu AS HUGEINT)) * 20000 + pu) // (2 * CAST(pu AS HUGEINT))) / 100.0 END AS user_growth_rate,
  CASE WHEN usage_bytes >= 1000000000000 THEN 'Enterprise' WHEN usage_bytes >= 100000000000 THEN 'Large'
       WHEN usage_bytes >= 10000000000 THEN 'Medium' ELSE 'Small' END AS usage_tier
FROM l
