WITH k AS (SELECT DISTINCT sales_rep_id FROM change_requests WHERE entity = 'sales_rep' AND action = 'delete' AND sales_rep_id IS NOT NULL),
gone AS (SELECT order_id FROM order_headers WHERE sales_rep_id IN (SELECT sales_rep_id FROM k))
SELECT 'sales_team' AS table_name, count(*) AS row_count, CAST(SUM(sales_rep_id) AS DECIMAL(38,0)) AS key_sum FROM sales_team WHERE sales_rep_id NOT IN (SELECT sales_rep_id FROM k)
UNION ALL
SELECT 'sales_targets', count(*), CAST(SUM(target_id) AS DECIMAL(38,0)) FROM sales_targets WHERE sales_rep_id IS NULL OR sales_rep_id NOT IN (SELECT sales_rep_id FROM k)
UNION ALL
SELECT 'order_headers', count(*), CAST(SUM(order_id) AS DECIMAL(38,0)) FROM order_headers WHERE sales_rep_id IS NULL OR sales_rep_id NOT IN (SELECT sales_rep_id FROM k)
UNION ALL
SELECT 'order_details', count(*), CAST(SUM(order_detail_id) AS DECIMAL(38,0)) FROM order_details WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)
