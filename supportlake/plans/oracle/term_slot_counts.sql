-- Hashed term counts per chunk: MD5 of the term as a 128-bit number, modulo one million.
WITH t AS (
  SELECT chunk_uid, unnest(regexp_extract_all(lower(chunk_text), '[a-z0-9가-힣_#@]+')) AS term FROM ({chunks})
)
SELECT chunk_uid, CAST({slot:term} AS INTEGER) AS slot, CAST(count(*) AS DOUBLE) AS weight FROM t GROUP BY 1, 2
