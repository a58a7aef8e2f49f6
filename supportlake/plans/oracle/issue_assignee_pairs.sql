-- Current (issue, assignee) pairs of silver issues.
SELECT DISTINCT issue_id, unnest(assignees) AS assignee FROM ({issues})
