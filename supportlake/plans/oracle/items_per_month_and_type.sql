-- Items per creation month and type with growth against the previous month row of the type.
WITH g AS (SELECT strftime(created_at, '%Y-%m') AS month, issue_type, count(*) AS items FROM ({items}) GROUP BY 1, 2),
l AS (SELECT *, lag(items) OVER (PARTITION BY issue_type ORDER BY month) AS p FROM g)
SELECT month, issue_type, CAST(items AS BIGINT) AS items,
       CASE WHEN p > 0 THEN sign(items - p) * ((abs(CAST(items - p AS HUGEINT)) * 20000 + p) // (2 * CAST(p AS HUGEINT))) / 100.0 END AS growth_pct
FROM l
