-- Chunks of at most 3,600 characters ending at sentence boundaries, 540 characters of overlap.
WITH RECURSIVE t AS ({chunk_texts}),
walk(doc_uid, idx, s) AS (
  SELECT doc_uid, 0, 0 FROM t WHERE n > 0
  UNION ALL
  SELECT w.doc_uid, w.idx + 1,
    coalesce(list_min(list_filter(t.bounds, lambda b: b >= {chunk_end} - 540 AND b < {chunk_end})), {chunk_end} - 540)
  FROM walk w JOIN t ON w.doc_uid = t.doc_uid
  WHERE {chunk_end} < t.n
)
SELECT t.doc_uid || ':' || CAST(w.idx AS VARCHAR) AS chunk_uid, t.doc_uid, t.repo, t.doc_type,
       CAST(w.idx AS BIGINT) AS chunk_index, CAST(w.s AS BIGINT) AS chunk_start,
       substr(t.text, w.s + 1, {chunk_end} - w.s) AS chunk_text
FROM walk w JOIN t ON w.doc_uid = t.doc_uid
