-- BM25 weights (k1 1.2, b 0.75) of the hashed term counts.
WITH p AS ({postings}), dl AS (SELECT chunk_uid, sum(weight) AS dl FROM p GROUP BY 1),
st AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(dl) AS avgdl FROM dl),
df AS (SELECT slot, count(*) AS df FROM p GROUP BY 1)
SELECT p.chunk_uid, p.slot,
       ln(1.0 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.weight * 2.2
       / (p.weight + 1.2 * (0.25 + 0.75 * dl.dl / st.avgdl)) AS weight
FROM p JOIN df USING (slot) JOIN dl USING (chunk_uid) CROSS JOIN st
