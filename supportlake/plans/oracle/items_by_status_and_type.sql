-- Items and closed items per status and type, created from 2024 through 2025.
SELECT status, issue_type, count(*) AS items, count(closed_at) AS closed_items
FROM ({items})
WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY status, issue_type
