-- Answers assembled from the stream equal the batch assembly, without the tool calls.
SELECT response_id, text, completed, error, chunks FROM ({answers})
