-- New, changed, unchanged or deleted chunks between the landings up to 2025-06-30 and all landings.
WITH prev AS (SELECT chunk_uid, sha256(chunk_text) AS h FROM ({chunks@2025-06-30})),
cur AS (SELECT chunk_uid, sha256(chunk_text) AS h FROM ({chunks}))
SELECT coalesce(prev.chunk_uid, cur.chunk_uid) AS chunk_uid,
       CASE WHEN prev.h IS NULL THEN 'new' WHEN cur.h IS NULL THEN 'deleted'
            WHEN prev.h <> cur.h THEN 'changed' ELSE 'unchanged' END AS status,
       prev.h AS previous_hash, cur.h AS current_hash
FROM prev FULL JOIN cur ON prev.chunk_uid = cur.chunk_uid
