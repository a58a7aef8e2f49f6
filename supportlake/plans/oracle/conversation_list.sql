-- Conversation index: first and last message time, distinct turns, last turn.
SELECT conv_id, min(ts) AS created_at, max(ts) AS updated_at,
       CAST(count(DISTINCT turn) AS BIGINT) AS messages, max(turn) AS last_turn
FROM chat_messages GROUP BY conv_id
