-- One row per streamed answer: text, tool calls with outputs, completion, first error, chunk count.
WITH c AS ({stream_chunks}),
f AS (SELECT response_id, seq, arg_min(line, (ts, line)) AS line FROM chat_stream GROUP BY ALL),
done AS (SELECT DISTINCT response_id FROM f WHERE line = 'data: [DONE]'),
outs AS (SELECT response_id, output_call_id, arg_min(output_content, seq) AS output
         FROM c WHERE type = 'tool_output' GROUP BY ALL),
calls AS (
  SELECT c.response_id, list({'id': c.tool_call_id, 'name': c.tool_name, 'output': o.output} ORDER BY c.seq) AS tool_calls
  FROM c LEFT JOIN outs o ON o.response_id = c.response_id AND o.output_call_id = c.tool_call_id
  WHERE c.type = 'tool_call' GROUP BY c.response_id
),
s AS (
  SELECT response_id, count(*) AS chunks,
         coalesce(string_agg(content, '' ORDER BY seq) FILTER (WHERE type = 'content' AND content IS NOT NULL), '') AS text,
         arg_min(error, seq) FILTER (WHERE type = 'error') AS error
  FROM c GROUP BY response_id
)
SELECT r.response_id, coalesce(s.text, '') AS text,
       coalesce(calls.tool_calls, []) AS tool_calls,
       done.response_id IS NOT NULL AS completed, s.error, CAST(coalesce(s.chunks, 0) AS BIGINT) AS chunks
FROM (SELECT DISTINCT response_id FROM chat_stream) r
LEFT JOIN s USING (response_id) LEFT JOIN calls USING (response_id) LEFT JOIN done USING (response_id)
