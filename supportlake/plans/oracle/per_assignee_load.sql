-- Open and closed items and mean days to close per assignee (NULL for unassigned items).
WITH e AS (SELECT created_at, closed_at,
                  unnest(CASE WHEN len(assignees) = 0 THEN [NULL::VARCHAR] ELSE assignees END) AS assignee
           FROM ({items}))
SELECT assignee, CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS open_items,
       CAST(count(*) FILTER (WHERE closed_at IS NOT NULL) AS BIGINT) AS closed_items,
       avg(CASE WHEN closed_at IS NOT NULL THEN (epoch_ms(closed_at) - epoch_ms(created_at)) / 86400000.0 END) AS mean_lead_days
FROM e GROUP BY 1
