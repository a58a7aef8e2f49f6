-- Tracker rows landed, accepted and rejected per entity, distinct keys, and silver and gold rows.
WITH landed AS (
  SELECT 'issue' AS entity, (SELECT count(*) FROM tracker_issues) AS landed, (SELECT count(*) FROM ({issues})) AS silver_rows,
         (SELECT count(*) FROM ({details}) WHERE doc_type = 'ISSUE') AS gold_rows
  UNION ALL SELECT 'pull', (SELECT count(*) FROM tracker_pulls), (SELECT count(*) FROM ({pulls})),
         (SELECT count(*) FROM ({details}) WHERE doc_type = 'PR')
  UNION ALL SELECT 'comment', (SELECT count(*) FROM tracker_comments), (SELECT count(*) FROM ({comments})), NULL
  UNION ALL SELECT 'item', (SELECT count(*) FROM tracker_items), (SELECT count(*) FROM ({items})), NULL
  UNION ALL SELECT 'timeline', (SELECT count(*) FROM tracker_timeline), (SELECT count(*) FROM ({timeline})), NULL),
accepted AS (SELECT entity, count(*) AS n, count(DISTINCT entity_key) AS keys FROM ({bronze}) GROUP BY entity)
SELECT entity, landed, coalesce(n, 0) AS bronze_rows, landed - coalesce(n, 0) AS rejected_rows,
       coalesce(keys, 0) AS bronze_keys, silver_rows, gold_rows
FROM landed LEFT JOIN accepted USING (entity)
