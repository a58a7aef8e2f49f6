-- Silver contracts: id and status from the number cell, trimmed text, integers and dates.
WITH t AS (
  SELECT *,
    regexp_replace(first_open_date, '([0-9]{2})\. *([0-9]{1,2})\. *([0-9]{1,2})', '20\1-\2-\3') AS od,
    regexp_replace(contract_date, '([0-9]{2})\. *([0-9]{1,2})\. *([0-9]{1,2})', '20\1-\2-\3') AS cd,
    regexp_replace(regexp_replace(coalesce(contract_gb, '0'), ',', '', 'g'), '\.[0-9]*$', '') AS g,
    regexp_replace(regexp_replace(coalesce(contract_user, '0'), ',', '', 'g'), '\.[0-9]*$', '') AS u
  FROM contract_sheet
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(od, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(od AS DATE) END AS open_d,
    CASE WHEN regexp_full_match(cd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(cd AS DATE) END AS contract_d
  FROM t
)
SELECT
  CASE WHEN regexp_full_match(row_no, '[0-9]+') THEN TRY_CAST(row_no AS INTEGER) END AS id,
  CASE WHEN row_no = '종료' THEN 'TERMINATED' WHEN row_no = '예정' THEN 'SCHEDULED' ELSE 'ACTIVE' END AS contract_status,
  trim(customer_name) AS customer_name, trim(domain_name) AS domain,
  trim(public_class) AS public_sector_type, trim(csp) AS csp,
  CASE WHEN regexp_full_match(g, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(g) AS INTEGER) END AS contract_gb,
  CASE WHEN regexp_full_match(u, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(u) AS INTEGER) END AS contract_users,
  open_d AS open_date, coalesce(contract_d, open_d) AS contract_date
FROM d
WHERE trim(domain_name) IS NOT NULL AND trim(domain_name) <> ''
  AND trim(customer_name) IS NOT NULL AND trim(customer_name) <> ''
