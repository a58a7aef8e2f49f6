-- Typed timeline events of lines that are JSON objects and break no rule.
WITH f AS (
  SELECT ingest_date, line, line->>'$.id' AS event_uid, line->>'$.repo' AS repo,
    TRY_CAST(line->>'$.number' AS INTEGER) AS number, line->>'$.number' AS number_text,
    lower(trim(line->>'$.event')) AS event, lower(trim(line->>'$.actor')) AS actor,
    line->>'$.detail' AS detail, {ts:c_txt} AS created_at
  FROM (SELECT *, line->>'$.created_at' AS c_txt
        FROM tracker_timeline WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{'))
)
SELECT event_uid, repo, number, event, actor, detail, created_at, ingest_date, line FROM f
WHERE event_uid IS NOT NULL AND repo IS NOT NULL AND number_text IS NOT NULL AND created_at IS NOT NULL
