-- Comments, timeline events and items whose parent issue or pull request is not in silver.
WITH parents AS (SELECT repo, number FROM ({issues}) UNION SELECT repo, number FROM ({pulls})),
ip AS (SELECT DISTINCT repo, number FROM ({issues}))
SELECT 'comment' AS child_entity, CAST(comment_id AS VARCHAR) AS child_key, repo, number FROM ({comments}) c
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.repo = c.repo AND p.number = c.number)
UNION ALL
SELECT 'timeline', event_uid, repo, number FROM ({timeline}) t
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.repo = t.repo AND p.number = t.number)
UNION ALL
SELECT 'item', project_item_id, repo, issue_number FROM ({items}) i
WHERE NOT EXISTS (SELECT 1 FROM ip WHERE ip.repo = i.repo AND ip.number = i.issue_number)
