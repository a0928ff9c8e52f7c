WITH k AS (SELECT DISTINCT order_id FROM change_requests WHERE entity = 'order' AND action = 'delete' AND order_id IS NOT NULL)
SELECT 'order_headers' AS table_name, count(*) AS row_count, CAST(SUM(order_id) AS DECIMAL(38,0)) AS key_sum FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM k)
UNION ALL
SELECT 'order_details', count(*), CAST(SUM(order_detail_id) AS DECIMAL(38,0)) FROM order_details WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM k)
