-- Compaction at 7,000 tokens keeping the last 3 tool results (write_todos excluded).
WITH m AS ({distinct_messages}),
tok AS (SELECT conv_id, turn, {est:content} AS c_est,
          coalesce((SELECT sum({est:x.name} + {est:x.args_json}) FROM (SELECT unnest(tool_calls) AS x)), 0) AS call_est
        FROM m),
over AS (SELECT conv_id FROM tok GROUP BY conv_id HAVING sum(c_est + call_est) > 7000),
cand AS (SELECT *, coalesce(type = 'tool' AND coalesce(name, '') NOT IN ('write_todos'), FALSE) AS is_cand FROM m),
kept AS (SELECT DISTINCT conv_id, tool_call_id FROM (
           SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM cand
           WHERE is_cand AND conv_id IN (SELECT conv_id FROM over)) WHERE rn <= 3),
out AS (
  SELECT c.*, c.is_cand AND c.conv_id IN (SELECT conv_id FROM over)
           AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.conv_id = c.conv_id
                           AND k.tool_call_id IS NOT DISTINCT FROM c.tool_call_id) AS cleared
  FROM cand c
), res AS (
  SELECT out.conv_id, out.turn, type, name,
         CASE WHEN cleared THEN '[이전 호출 결과 생략됨]' ELSE content END AS content, cleared, tok.call_est
  FROM out JOIN tok ON out.conv_id = tok.conv_id AND out.turn = tok.turn
)
SELECT conv_id, turn, type, name, content, cleared, CAST({est:content} + call_est AS BIGINT) AS tokens FROM res
