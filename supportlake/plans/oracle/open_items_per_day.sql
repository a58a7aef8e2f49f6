-- Items opened, closed and still open at the end of each UTC day, per issue type.
WITH spans AS (
  SELECT issue_type, CAST(created_at AS DATE) AS opened,
         greatest(CAST(created_at AS DATE), CAST(closed_at AS DATE)) AS closed, closed_at IS NOT NULL AS done
  FROM ({items})),
days AS (
  SELECT CAST(unnest(generate_series(min(opened), max(CASE WHEN done THEN closed ELSE opened END), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans)
SELECT d.day, t.issue_type, count(*) FILTER (WHERE s.opened = d.day) AS opened,
       count(*) FILTER (WHERE s.done AND s.closed = d.day) AS closed,
       count(*) FILTER (WHERE s.opened <= d.day AND NOT (s.done AND s.closed <= d.day)) AS open_items
FROM days d CROSS JOIN (SELECT DISTINCT issue_type FROM spans) t
LEFT JOIN spans s ON s.issue_type IS NOT DISTINCT FROM t.issue_type
GROUP BY d.day, t.issue_type
