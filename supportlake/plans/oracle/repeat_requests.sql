-- Per customer and type: items, items within 30 days of the previous one, mean days to close.
WITH i AS (
  SELECT *, lag(epoch_us(created_at)) OVER (PARTITION BY customer_name, issue_type
              ORDER BY created_at, project_item_id) AS prev_us
  FROM ({items}) WHERE customer_name IS NOT NULL AND issue_type IS NOT NULL
)
SELECT customer_name, issue_type, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE prev_us IS NOT NULL AND epoch_us(created_at) - prev_us <= CAST(30 AS BIGINT) * 86400 * 1000000) AS BIGINT) AS repeats,
       avg(CASE WHEN closed_at IS NOT NULL THEN (epoch_ms(closed_at) - epoch_ms(created_at)) / 86400000.0 END) AS mean_lead_days
FROM i GROUP BY 1, 2 HAVING count(*) >= 2
