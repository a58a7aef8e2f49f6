-- One row per (conv_id, turn); rows sharing it are copies.
SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages
