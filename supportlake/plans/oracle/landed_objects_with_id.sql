-- Bronze rows: every landed line that is a JSON object with a non-null id, repeats kept.
SELECT 'issue' AS entity, line->>'$.id' AS entity_key, ingest_date, line AS raw FROM tracker_issues
WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') AND line->>'$.id' IS NOT NULL
UNION ALL
SELECT 'pull', line->>'$.id', ingest_date, line FROM tracker_pulls
WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') AND line->>'$.id' IS NOT NULL
UNION ALL
SELECT 'comment', line->>'$.id', ingest_date, line FROM tracker_comments
WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') AND line->>'$.id' IS NOT NULL
UNION ALL
SELECT 'item', line->>'$.id', ingest_date, line FROM tracker_items
WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') AND line->>'$.id' IS NOT NULL
UNION ALL
SELECT 'timeline', line->>'$.id', ingest_date, line FROM tracker_timeline
WHERE json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') AND line->>'$.id' IS NOT NULL
