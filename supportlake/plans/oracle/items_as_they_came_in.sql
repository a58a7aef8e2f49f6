-- Each project item with its customer's contract, usage and earlier items at its creation.
WITH items AS ({items}), contracts AS ({contracts}), usage AS ({usage}),
contract AS (
  SELECT i.project_item_id, c.domain, c.contract_status, c.contract_gb, c.contract_users, c.contract_date
  FROM items i JOIN contracts c ON c.customer_name = i.customer_name AND c.contract_date <= CAST(i.created_at AS DATE)
  QUALIFY row_number() OVER (PARTITION BY i.project_item_id ORDER BY
    c.contract_date DESC, c.open_date DESC NULLS LAST, c.id DESC NULLS LAST, c.contract_gb DESC NULLS LAST,
    c.contract_users DESC NULLS LAST, c.domain ASC NULLS LAST, c.csp ASC NULLS LAST,
    c.public_sector_type ASC NULLS LAST, c.contract_status ASC NULLS LAST) = 1),
month AS (
  SELECT i.project_item_id, u.usage_month, u.usage_bytes, u.active_users
  FROM items i JOIN contract c USING (project_item_id)
  JOIN usage u ON u.domain = c.domain AND u.usage_month < strftime(i.created_at, '%Y-%m')
  WHERE regexp_full_match(u.usage_month, '[0-9]{4}-(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY i.project_item_id ORDER BY u.usage_month DESC) = 1),
earlier AS (
  SELECT i.project_item_id, count(*) AS earlier_items,
         count(*) FILTER (WHERE e.closed_at IS NULL OR e.closed_at > i.created_at) AS open_items,
         arg_max(e.project_item_id, (e.created_at, e.project_item_id)) AS previous_item_id
  FROM items i JOIN items e ON e.customer_name = i.customer_name
   AND (e.created_at, e.project_item_id) < (i.created_at, i.project_item_id)
  GROUP BY i.project_item_id)
SELECT i.project_item_id, i.customer_name, i.created_at, c.domain, c.contract_status, c.contract_gb, c.contract_users,
       c.contract_date, m.usage_month, m.usage_bytes, m.active_users, coalesce(e.earlier_items, 0) AS earlier_items,
       coalesce(e.open_items, 0) AS open_items, e.previous_item_id
FROM items i LEFT JOIN contract c USING (project_item_id) LEFT JOIN month m USING (project_item_id)
LEFT JOIN earlier e USING (project_item_id)
