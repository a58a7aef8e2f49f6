-- Typed chunks of streamed answers: first copy of each line, data lines before the first [DONE], JSON objects only.
WITH f AS (
  SELECT response_id, seq, arg_min(line, (ts, line)) AS line FROM chat_stream GROUP BY response_id, seq
), d AS (
  SELECT response_id, seq, substr(line, 7) AS payload FROM f WHERE starts_with(line, 'data: ')
), done AS (
  SELECT response_id, min(seq) AS done_seq FROM d WHERE payload = '[DONE]' GROUP BY response_id
)
SELECT d.response_id, d.seq, payload->>'$.type' AS type, payload->>'$.content' AS content,
       payload->>'$.tool_call.id' AS tool_call_id, payload->>'$.tool_call.name' AS tool_name,
       payload->>'$.tool_output.call_id' AS output_call_id, payload->>'$.tool_output.content' AS output_content,
       payload->>'$.error' AS error
FROM d LEFT JOIN done USING (response_id)
WHERE (done.done_seq IS NULL OR d.seq < done.done_seq)
  AND json_valid(payload) AND regexp_matches(payload, '^[ \t\n\r]*\{')
