-- Landed lines that break a conformance rule, with the rules in check order.
WITH l AS (
  SELECT 'issue' AS entity, ingest_date, line, TRUE AS has_state, ['OPEN', 'CLOSED'] AS states, FALSE AS item FROM tracker_issues
  UNION ALL SELECT 'pull', ingest_date, line, TRUE, ['OPEN', 'CLOSED', 'MERGED'], FALSE FROM tracker_pulls
  UNION ALL SELECT 'comment', ingest_date, line, FALSE, [], FALSE FROM tracker_comments
  UNION ALL SELECT 'item', ingest_date, line, FALSE, [], TRUE FROM tracker_items
  UNION ALL SELECT 'timeline', ingest_date, line, FALSE, [], FALSE FROM tracker_timeline
), c AS (
  SELECT *, coalesce(json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{'), FALSE) AS obj FROM l
), r AS (
  SELECT entity, ingest_date, line,
    CASE WHEN NOT obj THEN ['not_object'] ELSE list_filter([
      CASE WHEN line->>'$.id' IS NULL THEN 'no_id' END,
      CASE WHEN (item AND line->>'$.issue_number' IS NULL)
             OR (NOT item AND (line->>'$.repo' IS NULL OR line->>'$.number' IS NULL)) THEN 'no_parent' END,
      CASE WHEN has_state AND NOT coalesce(list_contains(states, upper(trim(line->>'$.state'))), FALSE) THEN 'bad_state' END,
      CASE WHEN ({ts:created_txt}) IS NULL THEN 'bad_created_at' END], lambda x: x IS NOT NULL) END AS rules
  FROM (SELECT *, CASE WHEN obj THEN line->>'$.created_at' END AS created_txt FROM c)
)
SELECT * FROM r WHERE len(rules) > 0
