WITH RECURSIVE walk(gone, cur, seen) AS (
  SELECT sales_rep_id, sales_rep_id, [sales_rep_id] FROM sales_team WHERE is_active = false
  UNION ALL
  SELECT w.gone, m.sales_rep_id, list_append(w.seen, m.sales_rep_id)
  FROM walk w JOIN sales_team s ON s.sales_rep_id = w.cur JOIN sales_team m ON m.sales_rep_id = s.manager_id
  WHERE NOT list_contains(w.seen, m.sales_rep_id)
), heirs AS (
  SELECT w.gone, arg_min(w.cur, len(w.seen)) AS heir
  FROM walk w JOIN sales_team s ON s.sales_rep_id = w.cur WHERE s.is_active GROUP BY w.gone
)
SELECT 'order_headers' AS table_name, order_id AS row_key, sales_rep_id AS old_rep_id, heir AS new_rep_id
FROM order_headers JOIN heirs ON sales_rep_id = gone WHERE order_status IN ('Pending', 'Processing')
UNION ALL
SELECT 'sales_team', sales_rep_id, manager_id, CASE WHEN heir <> sales_rep_id THEN heir END
FROM sales_team JOIN heirs ON manager_id = gone
