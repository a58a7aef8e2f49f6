-- Share of each segment's items that mention a term, against the share among all customers' items.
WITH i AS (
  SELECT m.public_sector_type,
         CASE WHEN latest_usage_bytes >= 1000000000000 THEN 'Enterprise' WHEN latest_usage_bytes >= 100000000000 THEN 'Large'
              WHEN latest_usage_bytes >= 10000000000 THEN 'Medium' ELSE 'Small' END AS usage_tier,
         list_distinct(regexp_extract_all(lower(coalesce(title, '') || chr(10) || coalesce(body, '')),
                                          '[a-z0-9가-힣_#@]+')) AS terms
  FROM ({items}) i JOIN ({master}) m ON i.customer_name = m.customer_name
), sizes AS (SELECT public_sector_type, usage_tier, count(*) AS segment_items FROM i GROUP BY ALL),
counts AS (SELECT public_sector_type, usage_tier, term, count(*) AS items
           FROM (SELECT public_sector_type, usage_tier, unnest(terms) AS term FROM i) GROUP BY ALL),
shares AS (
  SELECT c.*, s.segment_items, items / segment_items * 100.0 AS share_pct,
         sum(items) OVER (PARTITION BY term) / (SELECT count(*) FROM i) * 100.0 AS overall_pct
  FROM counts c JOIN sizes s ON c.usage_tier = s.usage_tier AND c.public_sector_type IS NOT DISTINCT FROM s.public_sector_type)
SELECT *, share_pct / overall_pct AS lift FROM shares
