-- ACTIVE contract totals per cloud provider (contracts as in the silver contract SQL).
SELECT csp, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(contract_gb) AS BIGINT) AS total_contract_gb,
       CAST(sum(contract_users) AS BIGINT) AS total_contract_users,
       avg(contract_gb) AS avg_contract_gb
FROM ({contracts}) c WHERE contract_status = 'ACTIVE' GROUP BY csp
