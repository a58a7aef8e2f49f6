-- Rows 26 to 50 of the newest-first item list.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, project_item_id ASC) AS position,
         project_item_id, issue_number, title, status, created_at FROM ({items}))
WHERE position BETWEEN 26 AND 50
