-- Text and output_text blocks of each message joined by a blank line; messages without any dropped.
WITH m AS ({distinct_messages}), v AS (
  SELECT conv_id, turn, type,
         list_filter(blocks, lambda b: b.type IN ('text', 'output_text') AND b.text IS NOT NULL AND b.text <> '') AS vis
  FROM m WHERE blocks IS NOT NULL
)
SELECT conv_id, turn, type, array_to_string(list_transform(vis, lambda b: b.text), chr(10) || chr(10)) AS visible_text
FROM v WHERE len(vis) > 0
