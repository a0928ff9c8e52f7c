WITH k AS (SELECT DISTINCT product_id FROM change_requests WHERE entity = 'product' AND action = 'delete' AND product_id IS NOT NULL)
SELECT 'products' AS table_name, count(*) AS row_count, CAST(SUM(product_id) AS DECIMAL(38,0)) AS key_sum FROM products WHERE product_id NOT IN (SELECT product_id FROM k)
UNION ALL
SELECT 'order_details', count(*), CAST(SUM(order_detail_id) AS DECIMAL(38,0)) FROM order_details WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM k)
