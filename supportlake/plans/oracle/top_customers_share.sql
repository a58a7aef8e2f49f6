-- The 20 customers with most items and each one's share of those 20 rows.
WITH g AS (SELECT customer_name AS category, count(*) AS count FROM ({items}) GROUP BY 1),
k AS (SELECT * FROM g ORDER BY count DESC, category ASC NULLS LAST LIMIT 20)
SELECT category, CAST(count AS BIGINT) AS count, count / sum(count) OVER () * 100.0 AS share_pct FROM k
