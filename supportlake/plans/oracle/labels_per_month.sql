-- Issues carrying each current label, per UTC creation month.
SELECT strftime(i.created_at, '%Y-%m') AS month, l.label_name, CAST(count(*) AS BIGINT) AS issues
FROM ({issues}) i JOIN (SELECT DISTINCT issue_id, unnest(labels) AS label_name FROM ({issues})) l USING (issue_id)
GROUP BY 1, 2
