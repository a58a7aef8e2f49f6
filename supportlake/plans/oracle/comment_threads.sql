-- Issue, pull-request and comment-thread documents (doc_uid, doc_type, repo, number, title, body).
SELECT 'ISSUE:' || repo || ':' || CAST(number AS VARCHAR) AS doc_uid, 'ISSUE' AS doc_type, repo, number, title, body FROM ({issues})
UNION ALL
SELECT 'PR:' || repo || ':' || CAST(number AS VARCHAR), 'PR', repo, number, title, body FROM ({pulls})
UNION ALL
SELECT 'COMMENT:' || repo || ':' || CAST(number AS VARCHAR), 'COMMENT', repo, number, repo || '#' || CAST(number AS VARCHAR),
       string_agg('@' || coalesce(author, 'unknown') || ': ' || coalesce(body, ''), chr(10) || chr(10)
                  ORDER BY created_at, comment_id)
FROM ({comments})
GROUP BY repo, number
