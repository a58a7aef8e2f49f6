-- Least-squares trend of each customer's storage over its domain's last 12 calendar months, against the contract.
WITH p AS (
  SELECT domain, usage_month, usage_bytes,
         CAST(substr(usage_month, 1, 4) AS INTEGER) * 12 + CAST(substr(usage_month, 6, 2) AS INTEGER) AS m
  FROM ({usage}) WHERE usage_bytes IS NOT NULL AND regexp_full_match(usage_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), r AS (
  SELECT *, max(m) OVER (PARTITION BY domain) - m AS x FROM p QUALIFY x < 12
), t AS (
  SELECT domain, count(*) AS points, max(usage_month) AS latest_month,
         CAST(arg_max(usage_bytes, usage_month) AS DOUBLE) / 1000000000.0 AS latest_gb,
         CASE WHEN count(*) > 1 THEN round(-regr_slope(CAST(usage_bytes AS DOUBLE), x) / 1000000.0) / 1000.0 END AS slope_gb
  FROM r GROUP BY domain
)
SELECT c.customer_name, c.domain, c.contract_gb, coalesce(points, 0) AS points, latest_month, latest_gb, slope_gb,
       CASE WHEN latest_gb > contract_gb THEN 0.0 WHEN slope_gb > 0 THEN (contract_gb - latest_gb) / slope_gb END AS months_left
FROM ({master}) c LEFT JOIN t ON c.domain = t.domain
