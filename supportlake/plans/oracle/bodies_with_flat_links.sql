-- Issue bodies with Markdown links written as 'label (url)'.
SELECT issue_id, regexp_replace(body, '\[([^\]\n]*)\]\(([^ \t\n\r\f\v)]+)\)', '\1 (\2)', 'g') AS text
FROM ({issues})
