-- AI answers whose trailing Markdown table lacks a separator or a closed last row, repaired.
WITH m AS (SELECT * FROM ({distinct_messages}) WHERE type = 'ai'),
l AS (SELECT conv_id, turn, content, string_split(coalesce(content, ''), chr(10)) AS lines FROM m),
k AS (
  SELECT *, len(lines) AS n,
    coalesce(nullif(list_position(list_transform(list_reverse(lines), lambda x: starts_with(x, '|')), false), 0) - 1,
             len(lines)) AS k
  FROM l
),
f AS (
  SELECT *,
    CASE WHEN k > 0 THEN length(lines[n - k + 1]) - length(replace(lines[n - k + 1], '|', '')) - 1 END AS cols,
    CASE WHEN k >= 2 THEN lines[n - k + 2] END AS second,
    CASE WHEN k > 0 THEN length(lines[n]) - length(replace(lines[n], '|', '')) - 1 END AS cells
  FROM k
),
g AS (
  SELECT *, k > 0 AND (second IS NULL OR NOT regexp_full_match(second, '[|:\- ]*')) AS need_sep,
         CASE WHEN k > 0 THEN greatest(cols - cells, 0) ELSE 0 END AS missing
  FROM f
),
h AS (
  SELECT *, CASE WHEN missing > 0 THEN list_concat(list_slice(lines, 1, n - 1), [lines[n] || repeat(' |', missing)])
                 ELSE lines END AS l2
  FROM g
)
SELECT conv_id, turn,
  CASE WHEN need_sep OR missing > 0 THEN array_to_string(
    CASE WHEN need_sep THEN list_concat(list_slice(l2, 1, n - k + 1), ['|' || repeat(' --- |', greatest(cols, 0))],
                                        list_slice(l2, n - k + 2, n))
         ELSE l2 END, chr(10)) ELSE content END AS content,
  need_sep OR missing > 0 AS repaired
FROM h
