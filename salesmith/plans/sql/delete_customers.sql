WITH k AS (SELECT DISTINCT customer_id FROM change_requests WHERE entity = 'customer' AND action = 'delete' AND customer_id IS NOT NULL),
gone AS (SELECT order_id FROM order_headers WHERE customer_id IN (SELECT customer_id FROM k))
SELECT 'customers' AS table_name, count(*) AS row_count, CAST(SUM(customer_id) AS DECIMAL(38,0)) AS key_sum FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM k)
UNION ALL
SELECT 'order_headers', count(*), CAST(SUM(order_id) AS DECIMAL(38,0)) FROM order_headers WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM k)
UNION ALL
SELECT 'order_details', count(*), CAST(SUM(order_detail_id) AS DECIMAL(38,0)) FROM order_details WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone)
