-- Issue and pull-request texts: the title marked with the type, a blank line, the body.
WITH d AS (
  SELECT 'ISSUE:' || repo || ':' || CAST(number AS VARCHAR) AS doc_uid, 'ISSUE' AS doc_type, title, body FROM ({issues})
  UNION ALL
  SELECT 'PR:' || repo || ':' || CAST(number AS VARCHAR), 'PR', title, body FROM ({pulls})
)
SELECT doc_uid, doc_type,
       array_to_string(list_filter([CASE WHEN title IS NOT NULL AND title <> '' THEN '[' || doc_type || '] ' || title END, body],
                                   lambda x: x IS NOT NULL AND x <> ''), chr(10) || chr(10)) AS text
FROM d
