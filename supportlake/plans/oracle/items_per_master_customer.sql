-- Items, open items and outages ('장애') of each master customer against its seats.
WITH m AS ({master}), c AS (
  SELECT customer_name, count(*) AS items, count(*) FILTER (WHERE closed_at IS NULL) AS open_items,
         count(*) FILTER (WHERE issue_type = '장애') AS outages
  FROM ({items}) WHERE customer_name IS NOT NULL GROUP BY 1
)
SELECT m.customer_name, m.domain, m.contract_users, CAST(coalesce(c.items, 0) AS BIGINT) AS items,
       CAST(coalesce(c.open_items, 0) AS BIGINT) AS open_items, CAST(coalesce(c.outages, 0) AS BIGINT) AS outages,
       CASE WHEN m.contract_users IS NOT NULL AND m.contract_users <> 0
            THEN CAST(coalesce(c.items, 0) AS DOUBLE) / m.contract_users * 100.0 END AS items_per_100_users
FROM m LEFT JOIN c ON m.customer_name = c.customer_name
