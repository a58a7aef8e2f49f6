-- The incrementally merged issue table equals silver issues over all landings.
SELECT issue_id, repo, number, state, updated_at, closed_at, lead_time, ingest_date FROM ({issues})
