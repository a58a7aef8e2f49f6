-- The streamed issue table equals silver issues over all landings.
SELECT issue_id, repo, number, state, author, labels, updated_at, closed_at, lead_time FROM ({issues})
