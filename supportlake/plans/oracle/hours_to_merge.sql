-- Merged pull requests per repository with mean, minimum and maximum hours to merge.
SELECT repo, CAST(count(*) AS BIGINT) AS merged_prs, avg(h) AS avg_hours, min(h) AS min_hours, max(h) AS max_hours
FROM (SELECT repo, (epoch_ms(merged_at) - epoch_ms(created_at)) / 3600000.0 AS h FROM ({pulls}) WHERE merged_at IS NOT NULL)
GROUP BY repo
