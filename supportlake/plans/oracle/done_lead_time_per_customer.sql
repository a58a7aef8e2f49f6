-- Lead-time figures per customer, slowest first.
WITH g AS (SELECT customer_name AS category, CAST(count(*) AS BIGINT) AS count, avg(days) AS avg_days,
                  min(days) AS min_days, max(days) AS max_days FROM ({done_items}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_days DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS position, *
FROM g
