-- Sync state after syncing on the newest landing date from the state of 2025-06-30 (same model).
WITH newest AS (SELECT max(ingest_date) AS day FROM (SELECT ingest_date FROM tracker_issues UNION ALL
                                                    SELECT ingest_date FROM tracker_pulls)),
prev AS (SELECT chunk_uid, sha256(chunk_text) AS h FROM ({chunks@2025-06-30})),
cur AS (SELECT chunk_uid, sha256(chunk_text) AS h FROM ({chunks}))
SELECT cur.chunk_uid, cur.h AS content_hash, 'hashed-projection-64' AS model,
       CASE WHEN prev.h IS NULL OR prev.h <> cur.h THEN (SELECT day FROM newest) ELSE DATE '2025-06-30' END AS synced_on,
       prev.h IS NULL OR prev.h <> cur.h AS embedded
FROM cur LEFT JOIN prev ON prev.chunk_uid = cur.chunk_uid
