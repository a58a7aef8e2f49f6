-- Silver project items: the newest valid snapshot per item id.
SELECT * EXCLUDE (line, rn) FROM (SELECT *, row_number() OVER (PARTITION BY project_item_id
  ORDER BY updated_at DESC NULLS LAST, ingest_date DESC, line DESC) AS rn FROM ({item_snapshots})) WHERE rn = 1
