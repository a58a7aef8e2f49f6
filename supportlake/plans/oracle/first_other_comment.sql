-- First comment by someone other than the issue author, per silver issue.
WITH i AS ({issues}), c AS ({comments}),
r AS (
  SELECT i.issue_id, min(c.created_at) AS first_response_at FROM i JOIN c ON i.repo = c.repo AND i.number = c.number
  WHERE (c.author IS NULL OR i.author IS NULL OR c.author <> i.author) AND c.created_at >= i.created_at
  GROUP BY 1
)
SELECT i.issue_id, i.repo, i.number, i.created_at, r.first_response_at,
       (epoch_ms(r.first_response_at) - epoch_ms(i.created_at)) / 3600000.0 AS response_hours
FROM i LEFT JOIN r ON i.issue_id = r.issue_id
