-- One wide row per silver issue and pull request: project fields, last five comments, whole timeline.
WITH base AS (
  SELECT 'ISSUE' AS doc_type, repo, number, title, state, author, labels, assignees, created_at, closed_at,
         CAST(NULL AS TIMESTAMPTZ) AS merged_at FROM ({issues})
  UNION ALL
  SELECT 'PR', repo, number, title, state, author, labels, assignees, created_at, closed_at, merged_at FROM ({pulls})
), proj AS (
  SELECT repo, issue_number AS number, status AS project_status, customer_name, issue_type FROM (
    SELECT *, row_number() OVER (PARTITION BY repo, issue_number ORDER BY project_item_id) AS rn
    FROM ({items}) WHERE repo IS NOT NULL) WHERE rn = 1
), rc AS (
  SELECT repo, number, list({'comment_id': comment_id, 'author': author, 'created_at': created_at, 'body': body}
                            ORDER BY created_at, comment_id) AS recent_comments
  FROM (SELECT *, row_number() OVER (PARTITION BY repo, number ORDER BY created_at DESC, comment_id DESC) AS r
        FROM ({comments})) WHERE r <= 5 GROUP BY 1, 2
), tl AS (
  SELECT repo, number, list({'event_uid': event_uid, 'event': event, 'actor': actor, 'detail': detail,
                             'created_at': created_at} ORDER BY created_at, event_uid) AS timeline
  FROM ({timeline}) GROUP BY 1, 2
)
SELECT b.doc_type, b.repo, b.number, b.title, b.state, b.author, b.labels, b.assignees, b.created_at, b.closed_at,
       b.merged_at, p.project_status, p.customer_name, p.issue_type,
       coalesce(rc.recent_comments, []) AS recent_comments, coalesce(tl.timeline, []) AS timeline
FROM base b
LEFT JOIN proj p ON b.doc_type = 'ISSUE' AND p.repo = b.repo AND p.number = b.number
LEFT JOIN rc ON rc.repo = b.repo AND rc.number = b.number
LEFT JOIN tl ON tl.repo = b.repo AND tl.number = b.number
