-- Typed project-item snapshots of lines that are JSON objects and break no rule.
WITH f AS (
  SELECT ingest_date, line, line->>'$.id' AS project_item_id, line->>'$.repo' AS repo,
    TRY_CAST(line->>'$.issue_number' AS INTEGER) AS issue_number, line->>'$.issue_number' AS number_text,
    trim(line->>'$.title') AS title, line->>'$.body' AS body, trim(line->>'$.status') AS status,
    trim(line->>'$.customer_name') AS customer_name, trim(line->>'$.issue_type') AS issue_type,
    lower(trim(line->>'$.assignee')) AS assignee,
    coalesce(list_sort(list_distinct(list_filter(list_transform(TRY_CAST(json_extract(line, '$.assignees') AS VARCHAR[]), lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> ''))), []) AS assignees,
    trim(line->>'$.channel') AS channel, trim(line->>'$.platform') AS platform,
    {ts:c_txt} AS created_at, {ts:x_txt} AS closed_at, {ts:u_txt} AS updated_at
  FROM (SELECT *, line->>'$.created_at' AS c_txt, line->>'$.closed_at' AS x_txt, line->>'$.updated_at' AS u_txt
        FROM tracker_items WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{'))
)
SELECT project_item_id, repo, issue_number, title, body, status, customer_name, issue_type, assignee,
       assignees, channel, platform, created_at, closed_at, updated_at, ingest_date, line
FROM f WHERE project_item_id IS NOT NULL AND number_text IS NOT NULL AND created_at IS NOT NULL
