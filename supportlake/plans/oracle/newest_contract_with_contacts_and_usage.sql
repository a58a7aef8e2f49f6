-- Customer master: each customer's newest contract, contact counts and latest usage of its domain.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY
      contract_date DESC NULLS LAST, open_date DESC NULLS LAST, id DESC NULLS LAST,
      contract_gb DESC NULLS LAST, contract_users DESC NULLS LAST, domain ASC NULLS LAST,
      csp ASC NULLS LAST, public_sector_type ASC NULLS LAST, contract_status ASC NULLS LAST) AS rn
    FROM ({contracts})) WHERE rn = 1
), cc AS ({contacts_per_domain}), lu AS (
  SELECT domain, usage_month AS latest_usage_month, usage_bytes AS latest_usage_bytes,
         active_users AS latest_active_users
  FROM (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY usage_month DESC) AS rn FROM ({usage}))
  WHERE rn = 1
)
SELECT l.customer_name, l.domain, l.contract_status, l.csp, l.public_sector_type, l.contract_gb,
       l.contract_users, l.open_date, l.contract_date,
       CAST(coalesce(cc.total_contacts, 0) AS BIGINT) AS total_contacts,
       CAST(coalesce(cc.active_contacts, 0) AS BIGINT) AS active_contacts,
       lu.latest_usage_month, lu.latest_usage_bytes, lu.latest_active_users,
       DATE '2026-01-01' AS snapshot_date
FROM latest l LEFT JOIN cc ON l.domain = cc.domain LEFT JOIN lu ON l.domain = lu.domain
