-- Spare or exceeded storage (1 GB = 10^9 bytes) and seats per master customer.
WITH m AS ({master}), g AS (SELECT *, CAST(latest_usage_bytes AS DOUBLE) / 1000000000.0 AS used_gb FROM m)
SELECT customer_name, domain, used_gb,
       CAST(contract_gb AS DOUBLE) - used_gb AS storage_headroom_gb,
       CASE WHEN contract_gb IS NOT NULL AND contract_gb <> 0 AND used_gb IS NOT NULL
            THEN used_gb / CAST(contract_gb AS DOUBLE) * 100.0 END AS storage_use_pct,
       CAST(contract_users AS BIGINT) - CAST(latest_active_users AS BIGINT) AS seat_headroom,
       CASE WHEN contract_users IS NOT NULL AND contract_users <> 0 AND latest_active_users IS NOT NULL
            THEN CAST(latest_active_users AS DOUBLE) / CAST(contract_users AS DOUBLE) * 100.0 END AS seat_use_pct,
       used_gb > CAST(contract_gb AS DOUBLE) AS over_storage,
       latest_active_users > contract_users AS over_seats
FROM g
