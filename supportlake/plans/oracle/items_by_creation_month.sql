-- Silver items with their UTC creation month.
SELECT project_item_id, strftime(created_at, '%Y-%m') AS created_month, customer_name, status, created_at
FROM ({items})
