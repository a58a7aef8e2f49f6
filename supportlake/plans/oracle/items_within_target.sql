-- Items per type closed within the type's target days, as of the end of 2025.
WITH t(issue_type, target_days) AS (VALUES ('장애', 1.0), ('버그', 3.0), ('개선', 14.0), ('일반', 7.0)),
i AS (SELECT * FROM ({items}) WHERE created_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00'),
g AS (
  SELECT t.issue_type, CAST(t.target_days AS DOUBLE) AS target_days, count(i.project_item_id) AS items,
         count(*) FILTER (WHERE i.closed_at IS NOT NULL AND i.closed_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
                          AND epoch_us(i.closed_at) - epoch_us(i.created_at) <= t.target_days * 86400.0 * 1e6) AS met
  FROM t LEFT JOIN i ON i.issue_type = t.issue_type GROUP BY 1, 2
)
SELECT issue_type, target_days, CAST(items AS BIGINT) AS items, CAST(met AS BIGINT) AS met,
       CAST(items - met AS BIGINT) AS open_or_late,
       CASE WHEN items > 0 THEN met / items * 100.0 END AS met_pct
FROM g
