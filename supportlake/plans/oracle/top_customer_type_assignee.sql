-- Item counts per (customer, type, assignee), an item once per assignee; the 10 largest.
WITH e AS (
  SELECT customer_name, issue_type,
         unnest(CASE WHEN len(assignees) = 0 THEN [NULL::VARCHAR] ELSE assignees END) AS assignee
  FROM ({items})
), g AS (SELECT customer_name, issue_type, assignee, count(*) AS count FROM e GROUP BY ALL)
SELECT [customer_name, issue_type, assignee] AS dim_values, CAST(count AS BIGINT) AS count
FROM g ORDER BY count DESC, customer_name ASC NULLS LAST, issue_type ASC NULLS LAST,
               assignee ASC NULLS LAST LIMIT 10
