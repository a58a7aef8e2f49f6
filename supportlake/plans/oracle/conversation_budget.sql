-- Messages, total estimated tokens and whether the total is above 7,000, per conversation.
SELECT conv_id, CAST(count(*) AS BIGINT) AS messages, CAST(sum(tokens) AS BIGINT) AS total_tokens,
       sum(tokens) > 7000 AS over_budget
FROM ({message_tokens}) GROUP BY conv_id
