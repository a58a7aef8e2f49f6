-- Silver pull requests: the newest valid snapshot per pull request.
SELECT * EXCLUDE (line, rn) FROM (SELECT *, row_number() OVER (PARTITION BY pr_id
  ORDER BY updated_at DESC NULLS LAST, ingest_date DESC, line DESC) AS rn FROM ({pull_snapshots})) WHERE rn = 1
