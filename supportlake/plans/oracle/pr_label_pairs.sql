-- Current (pull request, label) pairs of silver pull requests.
SELECT DISTINCT pr_id, unnest(labels) AS label_name FROM ({pulls})
