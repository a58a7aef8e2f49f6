-- Estimated tokens per distinct message: content plus tool-call names and arguments.
WITH m AS (
  SELECT DISTINCT ON (conv_id, turn) conv_id, turn, type, content, tool_calls FROM chat_messages
), est AS (
  SELECT conv_id, turn, type,
    CASE WHEN content IS NULL OR content = '' THEN 0
         ELSE length(regexp_replace(content, '[^가-힣]', '', 'g')) // 2
              + (length(content) - length(regexp_replace(content, '[^가-힣]', '', 'g'))) // 4 + 1 END AS c_tokens,
    tool_calls
  FROM m
)
SELECT conv_id, turn, type,
  CAST(c_tokens + coalesce((
    SELECT sum(
      CASE WHEN x.name IS NULL OR x.name = '' THEN 0
           ELSE length(regexp_replace(x.name, '[^가-힣]', '', 'g')) // 2
                + (length(x.name) - length(regexp_replace(x.name, '[^가-힣]', '', 'g'))) // 4 + 1 END
      + CASE WHEN x.args_json IS NULL OR x.args_json = '' THEN 0
           ELSE length(regexp_replace(x.args_json, '[^가-힣]', '', 'g')) // 2
                + (length(x.args_json) - length(regexp_replace(x.args_json, '[^가-힣]', '', 'g'))) // 4 + 1 END)
    FROM (SELECT unnest(tool_calls) AS x)), 0) AS BIGINT) AS tokens
FROM est
