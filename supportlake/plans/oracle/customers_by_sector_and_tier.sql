-- Master customers per public-sector class and usage tier of the latest usage bytes.
SELECT public_sector_type,
       CASE WHEN latest_usage_bytes >= 1000000000000 THEN 'Enterprise'
            WHEN latest_usage_bytes >= 100000000000 THEN 'Large'
            WHEN latest_usage_bytes >= 10000000000 THEN 'Medium' ELSE 'Small' END AS usage_tier,
       CAST(count(*) AS BIGINT) AS customers
FROM ({master}) GROUP BY ALL
