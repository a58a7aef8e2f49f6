-- Messages of every conversation a search request came from.
SELECT conv_id, turn, type, content, name, tool_call_id, ts FROM ({distinct_messages})
WHERE conv_id IN (SELECT conv_id FROM search_requests WHERE conv_id IS NOT NULL)
