-- Usage and contact domains that match no contract domain, with their row counts.
SELECT 'usage' AS source, domain, CAST(count(*) AS BIGINT) AS rows FROM ({usage})
WHERE domain NOT IN (SELECT domain FROM ({contracts}) WHERE domain IS NOT NULL) GROUP BY domain
UNION ALL
SELECT 'contact' AS source, domain, CAST(count(*) AS BIGINT) AS rows FROM ({contacts})
WHERE domain NOT IN (SELECT domain FROM ({contracts}) WHERE domain IS NOT NULL) GROUP BY domain
