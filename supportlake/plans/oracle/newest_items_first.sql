-- The 50 newest project items, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, project_item_id ASC) AS INTEGER) AS position,
       issue_number, title, status, customer_name, assignee, created_at, closed_at
FROM ({items}) ORDER BY created_at DESC, project_item_id ASC LIMIT 50
