-- The 200 newest project items with type and assignees, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, project_item_id ASC) AS INTEGER) AS position,
       project_item_id, issue_number, title, status, customer_name, issue_type, assignees, created_at
FROM ({items}) ORDER BY created_at DESC, project_item_id ASC LIMIT 200
