-- Periods that each project item spent in one status, from all its snapshots.
WITH moments AS (
  SELECT * FROM (SELECT project_item_id, status, updated_at, row_number() OVER (
      PARTITION BY project_item_id, updated_at ORDER BY ingest_date DESC NULLS LAST, line DESC) AS rn
    FROM ({item_snapshots}) WHERE updated_at IS NOT NULL AND status <> '') WHERE rn = 1
), changes AS (
  SELECT *, lag(status) OVER (PARTITION BY project_item_id ORDER BY updated_at) AS earlier FROM moments
), periods AS (
  SELECT project_item_id, CAST(row_number() OVER w AS INTEGER) AS period, status, updated_at AS since,
         lead(updated_at) OVER w AS until
  FROM changes WHERE earlier IS DISTINCT FROM status WINDOW w AS (PARTITION BY project_item_id ORDER BY updated_at)
)
SELECT *, (epoch_ms(until) - epoch_ms(since)) / 3600000.0 AS hours FROM periods
