-- Silver comments: the newest valid snapshot per comment, so edits replace the body.
SELECT * EXCLUDE (line, rn) FROM (SELECT *, row_number() OVER (PARTITION BY comment_id
  ORDER BY updated_at DESC NULLS LAST, ingest_date DESC, line DESC) AS rn FROM ({comment_snapshots})) WHERE rn = 1
