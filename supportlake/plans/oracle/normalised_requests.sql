-- Search requests trimmed, types upper-cased, top_k defaulted, with rejection reasons.
WITH n AS (
  SELECT request_id, regexp_replace(query, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS query_text,
         CASE WHEN repo <> '' THEN repo END AS repo,
         list_filter(list_transform(doc_types, lambda x: upper(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS t,
         CAST(coalesce(top_k, 5) AS INTEGER) AS top_k
  FROM search_requests
), r AS (
  SELECT request_id, query_text, repo, CASE WHEN len(t) > 0 THEN t END AS doc_types, top_k,
    list_filter([
      CASE WHEN query_text IS NULL OR query_text = '' THEN 'blank_query' END,
      CASE WHEN NOT (query_text IS NULL OR query_text = '')
                AND len(regexp_extract_all(lower(query_text), '[a-z0-9가-힣_#@]+')) = 0 THEN 'no_tokens' END,
      CASE WHEN top_k < 1 OR top_k > 50 THEN 'bad_top_k' END], lambda x: x IS NOT NULL) AS reasons
  FROM n
)
SELECT request_id, query_text, repo, doc_types, top_k, len(reasons) = 0 AS valid, reasons FROM r
