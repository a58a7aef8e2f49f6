-- ACTIVE contract totals per public-sector class.
SELECT public_sector_type, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(contract_gb) AS BIGINT) AS total_contract_gb,
       CAST(sum(contract_users) AS BIGINT) AS total_contract_users
FROM ({contracts}) c WHERE contract_status = 'ACTIVE' GROUP BY public_sector_type
