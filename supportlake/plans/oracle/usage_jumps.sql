-- Domain months where a usage metric grew by at least 50 % over the previous month row.
WITH l AS (
  SELECT domain, usage_month, mail_count, usage_bytes, active_users,
         lag(mail_count) OVER w AS pm, lag(usage_bytes) OVER w AS pb, lag(active_users) OVER w AS pu
  FROM ({usage}) WINDOW w AS (PARTITION BY domain ORDER BY usage_month)
), s AS (
  SELECT domain, usage_month, 'mail_count' AS metric, CAST(pm AS BIGINT) AS previous_value, CAST(mail_count AS BIGINT) AS value FROM l
  UNION ALL SELECT domain, usage_month, 'usage_bytes', CAST(pb AS BIGINT), CAST(usage_bytes AS BIGINT) FROM l
  UNION ALL SELECT domain, usage_month, 'active_users', CAST(pu AS BIGINT), CAST(active_users AS BIGINT) FROM l
), g AS (
  SELECT *, CASE WHEN previous_value > 0 AND value IS NOT NULL THEN
    sign(value - previous_value) * ((abs(CAST(value - previous_value AS HUGEINT)) * 20000 + previous_value)
      // (2 * CAST(previous_value AS HUGEINT))) / 100.0 END AS growth_pct
  FROM s
)
SELECT * FROM g WHERE growth_pct >= 50.0
