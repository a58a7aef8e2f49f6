-- Silver issues: the newest valid snapshot per issue id.
SELECT issue_id, repo, number, title, body, state, author, labels, assignees, created_at, updated_at,
       closed_at, created_date, lead_time, ingest_date
FROM (SELECT *, row_number() OVER (PARTITION BY issue_id
        ORDER BY updated_at DESC NULLS LAST, ingest_date DESC, line DESC) AS rn
      FROM ({issue_snapshots}))
WHERE rn = 1
