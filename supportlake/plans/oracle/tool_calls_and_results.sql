-- Calls, results, unmatched results and mean result tokens per tool name.
WITH m AS ({distinct_messages}),
calls AS (SELECT conv_id, unnest(tool_calls) AS c FROM m WHERE type = 'ai'),
ids AS (SELECT DISTINCT conv_id, c.id AS id FROM calls),
res AS (
  SELECT m.name, m.content,
         NOT EXISTS (SELECT 1 FROM ids WHERE ids.conv_id = m.conv_id AND ids.id = m.tool_call_id) AS unmatched
  FROM m WHERE type = 'tool'
),
stacked AS (
  SELECT c.name AS tool_name, 1 AS k_call, 0 AS k_res, 0 AS k_un, NULL::BIGINT AS tok FROM calls
  UNION ALL
  SELECT name, 0, 1, CASE WHEN unmatched THEN 1 ELSE 0 END,
         CASE WHEN content IS NULL OR content = '' THEN 0
              ELSE length(regexp_replace(content, '[^가-힣]', '', 'g')) // 2
                   + (length(content) - length(regexp_replace(content, '[^가-힣]', '', 'g'))) // 4 + 1 END
  FROM res
)
SELECT tool_name, CAST(sum(k_call) AS BIGINT) AS calls, CAST(sum(k_res) AS BIGINT) AS results,
       CAST(sum(k_un) AS BIGINT) AS unmatched_results, avg(tok) AS avg_result_tokens
FROM stacked GROUP BY tool_name
