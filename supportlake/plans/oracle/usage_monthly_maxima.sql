-- Silver usage: month text and domain with each metric at its maximum.
WITH typed AS (
  SELECT
    CASE
      WHEN extract_date IS NULL THEN NULL
      WHEN regexp_full_match(extract_date, '[0-9]{2}\. *[0-9]{1,2}\. *[0-9]{1,2}')
        THEN '20' || regexp_extract(extract_date, '^([0-9]{2})', 1) || '-'
             || lpad(regexp_extract(extract_date, '^[0-9]{2}\. *([0-9]{1,2})', 1), 2, '0')
      ELSE regexp_replace(extract_date, '-([0-9])$', '-0\1')
    END AS usage_month,
    trim(domain_name) AS domain,
    regexp_replace(regexp_replace(mail_count, ',', '', 'g'), '\.[0-9]*$', '') AS m,
    regexp_replace(regexp_replace(size_bytes, ',', '', 'g'), '\.[0-9]*$', '') AS b,
    regexp_replace(regexp_replace(active_users, ',', '', 'g'), '\.[0-9]*$', '') AS u
  FROM usage_sheet
)
SELECT usage_month, domain,
       max(CASE WHEN regexp_full_match(m, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(m) AS INTEGER) END) AS mail_count,
       max(CASE WHEN regexp_full_match(b, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(b) AS BIGINT) END) AS usage_bytes,
       max(CASE WHEN regexp_full_match(u, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(u) AS INTEGER) END) AS active_users
FROM typed
WHERE domain IS NOT NULL AND domain <> '' AND usage_month IS NOT NULL
GROUP BY usage_month, domain
