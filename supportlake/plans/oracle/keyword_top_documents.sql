-- Keyword search for valid requests: sparse inner product, prefetch min(50, 3k), best chunk per document, top k.
WITH r AS (SELECT * FROM ({requests}) WHERE valid),
qv AS (
  SELECT request_id, CAST({slot:term} AS INTEGER) AS slot, CAST(count(*) AS DOUBLE) AS qw
  FROM (SELECT request_id, unnest(regexp_extract_all(lower(query_text), '[a-z0-9가-힣_#@]+')) AS term FROM r)
  GROUP BY 1, 2
),
c AS ({chunks}), p AS ({postings}),
sc AS (
  SELECT r.request_id, p.chunk_uid, c.doc_uid, r.top_k, least(50, 3 * r.top_k) AS pf, sum(qv.qw * p.weight) AS score
  FROM qv JOIN p USING (slot) JOIN c ON c.chunk_uid = p.chunk_uid JOIN r ON r.request_id = qv.request_id
  WHERE (r.repo IS NULL OR c.repo = r.repo) AND (r.doc_types IS NULL OR list_contains(r.doc_types, c.doc_type))
  GROUP BY ALL
),
pre AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid) AS rn FROM sc) WHERE rn <= pf),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, doc_uid ORDER BY score DESC, chunk_uid) AS d FROM pre) WHERE d = 1),
rk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, chunk_uid) AS rank FROM best) WHERE rank <= top_k)
SELECT rk.request_id, CAST(rk.rank AS INTEGER) AS rank, rk.chunk_uid, rk.doc_uid, c.repo, c.doc_type, c.chunk_index,
       rk.score,
       regexp_replace(replace(substr(c.chunk_text, 1, 200), chr(10), ' '), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')
       || CASE WHEN length(c.chunk_text) > 200 THEN '...' ELSE '' END AS preview
FROM rk JOIN c ON c.chunk_uid = rk.chunk_uid
