-- Issue bodies with closed fenced code blocks lifted out into a list.
SELECT issue_id,
       regexp_replace(body, '(?ms)^```[^\n]*\n(.*?)^[ \t]*```[ \t]*$', '', 'g') AS text,
       coalesce(list_transform(regexp_extract_all(body, '(?ms)^```[^\n]*\n(.*?)^[ \t]*```[ \t]*$', 1),
                               lambda x: regexp_replace(x, '\n$', '')), []) AS code_blocks
FROM ({issues})
