-- Each customer's newest contract dated on or before 2024-12-31.
SELECT customer_name, domain, contract_status, contract_gb, contract_users, contract_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY
    contract_date DESC NULLS LAST, open_date DESC NULLS LAST, id DESC NULLS LAST,
    contract_gb DESC NULLS LAST, contract_users DESC NULLS LAST, domain ASC NULLS LAST,
    csp ASC NULLS LAST, public_sector_type ASC NULLS LAST, contract_status ASC NULLS LAST) AS rn
  FROM ({contracts}) WHERE contract_date <= DATE '2024-12-31') WHERE rn = 1
