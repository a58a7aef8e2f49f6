-- Customer health: headroom, support load and latest usage trend, with the reasons to look at an account.
WITH h AS ({headroom}), s AS ({support}),
t AS (
  SELECT domain, usage_growth_rate AS latest_usage_growth_pct, user_growth_rate AS latest_user_growth_pct, usage_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY usage_month DESC) AS rn FROM ({usage_analytics}))
  WHERE rn = 1
),
o AS (
  SELECT customer_name, count(*) AS open_outages FROM ({items})
  WHERE issue_type = '장애' AND closed_at IS NULL AND customer_name IS NOT NULL GROUP BY 1
),
j AS (
  SELECT h.customer_name, h.domain, coalesce(t.usage_tier, 'Small') AS usage_tier, t.latest_usage_growth_pct,
         t.latest_user_growth_pct, h.used_gb, h.storage_use_pct, h.seat_use_pct, s.items, s.open_items, s.outages,
         CAST(coalesce(o.open_outages, 0) AS BIGINT) AS open_outages, s.items_per_100_users,
         h.over_storage, h.over_seats
  FROM h LEFT JOIN s ON h.customer_name = s.customer_name LEFT JOIN t ON h.domain = t.domain
  LEFT JOIN o ON h.customer_name = o.customer_name
)
SELECT customer_name, domain, usage_tier, latest_usage_growth_pct, latest_user_growth_pct, used_gb, storage_use_pct,
       seat_use_pct, items, open_items, outages, open_outages, items_per_100_users,
       list_filter([CASE WHEN over_storage THEN 'over_storage' END, CASE WHEN over_seats THEN 'over_seats' END,
                    CASE WHEN latest_usage_growth_pct <= -20.0 THEN 'usage_drop' END,
                    CASE WHEN open_outages > 0 THEN 'open_outage' END,
                    CASE WHEN items_per_100_users > 10.0 THEN 'heavy_support' END], lambda x: x IS NOT NULL) AS attention
FROM j
