-- Current (issue, label) pairs of silver issues.
SELECT DISTINCT issue_id, unnest(labels) AS label_name FROM ({issues})
