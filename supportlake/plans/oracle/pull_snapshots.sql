-- Typed pull-request snapshots of lines that are JSON objects and break no rule.
WITH f AS (
  SELECT ingest_date, line,
    TRY_CAST(line->>'$.id' AS BIGINT) AS pr_id, line->>'$.id' AS id_text,
    line->>'$.repo' AS repo, TRY_CAST(line->>'$.number' AS INTEGER) AS number,
    line->>'$.number' AS number_text, line->>'$.title' AS title, line->>'$.body' AS body,
    upper(trim(line->>'$.state')) AS raw_state, lower(trim(line->>'$.author')) AS author,
    coalesce(list_sort(list_distinct(list_filter(list_transform(TRY_CAST(json_extract(line, '$.labels') AS VARCHAR[]), lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> ''))), []) AS labels,
    coalesce(list_sort(list_distinct(list_filter(list_transform(TRY_CAST(json_extract(line, '$.assignees') AS VARCHAR[]), lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> ''))), []) AS assignees,
    TRY_CAST(line->>'$.draft' AS BOOLEAN) AS draft,
    {ts:c_txt} AS created_at, {ts:u_txt} AS updated_at, {ts:x_txt} AS closed_at, {ts:m_txt} AS merged_at
  FROM (SELECT *, line->>'$.created_at' AS c_txt, line->>'$.updated_at' AS u_txt,
               line->>'$.closed_at' AS x_txt, line->>'$.merged_at' AS m_txt
        FROM tracker_pulls WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{'))
)
SELECT pr_id, repo, number, title, body, CASE WHEN raw_state = 'MERGED' THEN 'CLOSED' ELSE raw_state END AS state,
       author, labels, assignees, draft, created_at, updated_at, closed_at, merged_at,
       CAST(created_at AS DATE) AS created_date,
       (epoch_ms(closed_at) - epoch_ms(created_at)) / 86400000.0 AS lead_time, ingest_date, line
FROM f
WHERE id_text IS NOT NULL AND repo IS NOT NULL AND number_text IS NOT NULL
  AND raw_state IN ('OPEN', 'CLOSED', 'MERGED') AND created_at IS NOT NULL
