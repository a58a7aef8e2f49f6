-- Count, mean, minimum and maximum whole days to close of done items.
SELECT CAST(count(*) AS BIGINT) AS count, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
FROM ({done_items})
