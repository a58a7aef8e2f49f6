-- Typed comment snapshots of lines that are JSON objects and break no rule.
WITH f AS (
  SELECT ingest_date, line, TRY_CAST(line->>'$.id' AS BIGINT) AS comment_id, line->>'$.id' AS id_text,
    line->>'$.repo' AS repo, TRY_CAST(line->>'$.number' AS INTEGER) AS number, line->>'$.number' AS number_text,
    lower(trim(line->>'$.author')) AS author, line->>'$.body' AS body,
    {ts:c_txt} AS created_at, {ts:u_txt} AS updated_at
  FROM (SELECT *, line->>'$.created_at' AS c_txt, line->>'$.updated_at' AS u_txt
        FROM tracker_comments WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{'))
)
SELECT comment_id, repo, number, author, body, created_at, updated_at, ingest_date, line FROM f
WHERE id_text IS NOT NULL AND repo IS NOT NULL AND number_text IS NOT NULL AND created_at IS NOT NULL
