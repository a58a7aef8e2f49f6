-- Valid requests whose keyword search finds nothing: empty scope or no shared term.
WITH r AS (SELECT * FROM ({requests}) WHERE valid), c AS ({chunks}), hits AS ({keyword_search})
SELECT r.request_id, r.query_text, r.repo,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE (r.repo IS NULL OR c.repo = r.repo)
                         AND (r.doc_types IS NULL OR list_contains(r.doc_types, c.doc_type)))
            THEN 'no_match' ELSE 'empty_scope' END AS reason
FROM r WHERE r.request_id NOT IN (SELECT request_id FROM hits)
