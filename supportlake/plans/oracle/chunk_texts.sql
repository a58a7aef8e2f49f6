-- Texts of silver issues and pull requests (title, blank line, body) with their sentence boundaries.
WITH d AS (
  SELECT 'ISSUE:' || repo || ':' || CAST(number AS VARCHAR) AS doc_uid, repo, 'ISSUE' AS doc_type, title, body FROM ({issues})
  UNION ALL
  SELECT 'PR:' || repo || ':' || CAST(number AS VARCHAR), repo, 'PR', title, body FROM ({pulls})
), t AS (
  SELECT doc_uid, repo, doc_type,
         array_to_string(list_filter([title, body], lambda x: x IS NOT NULL AND x <> ''), chr(10) || chr(10)) AS text
  FROM d
), c AS (
  SELECT *, length(text) AS n, string_split(text, '') AS ch FROM t
)
SELECT doc_uid, repo, doc_type, text, n,
  list_sort(list_distinct(list_concat(
    list_transform(list_filter(range(n), lambda k: ch[k + 1] = chr(10)), lambda k: k + 1),
    list_transform(list_filter(range(greatest(n - 1, 0)), lambda k: ch[k + 1] IN ('.', '!', '?')
                   AND ch[k + 2] IN (' ', chr(9), chr(10))), lambda k: k + 2)))) AS bounds
FROM c
