-- Entries of the detail view that differ from the night before, with the columns that do.
WITH v AS (
  SELECT 1 AS k, * FROM ({details@2025-03-31}) UNION ALL BY NAME
  SELECT 2 AS k, * FROM ({details@2025-09-30}) UNION ALL BY NAME
  SELECT 3 AS k, * FROM ({details@2026-01-31})
), texts AS (
  SELECT k, doc_type, repo, number, coalesce('=' || CAST(COLUMNS(* EXCLUDE (k, doc_type, repo, number)) AS VARCHAR), '') FROM v
), cells AS (
  SELECT k, doc_type, repo, number, name, list_sort(list(DISTINCT value)) AS held
  FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (k, doc_type, repo, number)) INTO NAME name VALUE value)
  GROUP BY ALL
), pairs AS (
  SELECT coalesce(n.k, o.k + 1) AS k, coalesce(n.doc_type, o.doc_type) AS doc_type, coalesce(n.repo, o.repo) AS repo,
         coalesce(n.number, o.number) AS number, coalesce(n.name, o.name) AS name, o.held AS old_held, n.held AS new_held
  FROM cells n FULL JOIN cells o ON n.k = o.k + 1 AND n.doc_type = o.doc_type AND n.repo = o.repo
    AND n.number IS NOT DISTINCT FROM o.number AND n.name = o.name
), entries AS (
  SELECT k, doc_type, repo, number,
         CASE WHEN bool_and(old_held IS NULL) THEN 'new' WHEN bool_and(new_held IS NULL) THEN 'gone' ELSE 'changed' END AS change,
         list(name) FILTER (WHERE old_held IS DISTINCT FROM new_held) AS names
  FROM pairs WHERE k <= 3 GROUP BY ALL
)
SELECT [DATE '2025-03-31', DATE '2025-09-30', DATE '2026-01-31'][k] AS night, doc_type, repo, number, change,
       CASE WHEN change = 'changed' THEN list_filter(
         ['title', 'state', 'author', 'labels', 'assignees', 'created_at', 'closed_at', 'merged_at', 'project_status',
          'customer_name', 'issue_type', 'recent_comments', 'timeline'], lambda x: list_contains(names, x)) END AS changed_columns
FROM entries WHERE len(names) > 0
