-- Silver timeline: one row per event uid, the latest landing and then the greatest line.
SELECT * EXCLUDE (line, rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_uid
  ORDER BY ingest_date DESC, line DESC) AS rn FROM ({timeline_snapshots})) WHERE rn = 1
