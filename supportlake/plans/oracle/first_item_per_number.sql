-- One item per issue number (lowest repo, then lowest item id), body cut to 500 characters.
SELECT issue_number, repo, project_item_id, title, status, customer_name, assignee, created_at, closed_at,
       left(body, 500) AS body
FROM (SELECT *, row_number() OVER (PARTITION BY issue_number ORDER BY repo ASC NULLS LAST,
        project_item_id ASC) AS rn FROM ({items}) WHERE issue_number IS NOT NULL)
WHERE rn = 1
