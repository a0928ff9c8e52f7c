SELECT 'customers' AS table_name, count(*) AS row_count, CAST(SUM(customer_id) AS DECIMAL(38,0)) AS key_sum FROM customers
UNION ALL
SELECT 'sales_team' AS table_name, count(*) AS row_count, CAST(SUM(sales_rep_id) AS DECIMAL(38,0)) AS key_sum FROM sales_team
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, CAST(SUM(product_id) AS DECIMAL(38,0)) AS key_sum FROM products
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS row_count, CAST(SUM(order_id) AS DECIMAL(38,0)) AS key_sum FROM order_headers
UNION ALL
SELECT 'order_details' AS table_name, count(*) AS row_count, CAST(SUM(order_detail_id) AS DECIMAL(38,0)) AS key_sum FROM order_details
UNION ALL
SELECT 'sales_targets' AS table_name, count(*) AS row_count, CAST(SUM(target_id) AS DECIMAL(38,0)) AS key_sum FROM sales_targets
