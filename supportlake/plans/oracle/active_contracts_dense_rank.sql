-- Dense rank of ACTIVE contract rows by contracted GB, NULL last, with tiers.
SELECT customer_name, domain, csp, contract_gb, contract_users,
       CAST(dense_rank() OVER (ORDER BY contract_gb DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CASE WHEN dense_rank() OVER (ORDER BY contract_gb DESC NULLS LAST) <= 10 THEN 'Top 10'
            WHEN dense_rank() OVER (ORDER BY contract_gb DESC NULLS LAST) <= 50 THEN 'Top 50'
            ELSE 'Others' END AS revenue_tier
FROM ({contracts}) WHERE contract_status = 'ACTIVE'
