-- Events and distinct issues per UTC day and event type, with the busiest issue.
WITH p AS (SELECT CAST(created_at AS DATE) AS day, event, repo, number, count(*) AS n FROM ({timeline}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, event ORDER BY n DESC, repo ASC, number ASC) AS rn FROM p)
SELECT day, event, CAST(sum(n) AS BIGINT) AS events, CAST(count(*) AS BIGINT) AS issues,
       max(CASE WHEN rn = 1 THEN repo || '#' || CAST(number AS VARCHAR) END) AS top_issue
FROM r GROUP BY day, event
