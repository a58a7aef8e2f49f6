-- Issue bodies with short lines (under 40 characters) joined to the next non-blank line of their paragraph.
SELECT issue_id,
  CASE WHEN body IS NOT NULL THEN list_reduce(string_split(body, chr(10)), lambda acc, x:
    CASE WHEN trim(x) <> '' AND trim(regexp_extract(acc, '[^\n]*$')) <> '' AND length(regexp_extract(acc, '[^\n]*$')) < 40
         THEN acc || ' ' || x ELSE acc || chr(10) || x END) END AS text
FROM ({issues})
