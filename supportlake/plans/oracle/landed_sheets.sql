-- The three sheets as landed for 2026-01-01: row counts and column names in sheet order.
SELECT sheet, DATE '2026-01-01' AS ingest_date, rows_written,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = s.tbl) AS columns
FROM (SELECT 'usage' AS sheet, 'usage_sheet' AS tbl, (SELECT CAST(count(*) AS BIGINT) FROM usage_sheet) AS rows_written
      UNION ALL SELECT 'contract', 'contract_sheet', (SELECT CAST(count(*) AS BIGINT) FROM contract_sheet)
      UNION ALL SELECT 'contact', 'contact_sheet', (SELECT CAST(count(*) AS BIGINT) FROM contact_sheet)) s
