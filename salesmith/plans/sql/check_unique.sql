SELECT 'customers' AS table_name, customer_id AS row_key, 'unique' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM customers WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'unique' AS rule, 'sales_rep_id' AS column_name, CAST(sales_rep_id AS VARCHAR) AS value FROM sales_team WHERE sales_rep_id IN (SELECT sales_rep_id FROM sales_team WHERE sales_rep_id IS NOT NULL GROUP BY sales_rep_id HAVING count(*) > 1)
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'unique' AS rule, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value FROM products WHERE product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'unique' AS rule, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value FROM order_headers WHERE order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'unique' AS rule, 'order_detail_id' AS column_name, CAST(order_detail_id AS VARCHAR) AS value FROM order_details WHERE order_detail_id IN (SELECT order_detail_id FROM order_details WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id HAVING count(*) > 1)
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'unique' AS rule, 'target_id' AS column_name, CAST(target_id AS VARCHAR) AS value FROM sales_targets WHERE target_id IN (SELECT target_id FROM sales_targets WHERE target_id IS NOT NULL GROUP BY target_id HAVING count(*) > 1)
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'unique' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM customers WHERE email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'unique' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM sales_team WHERE email IN (SELECT email FROM sales_team WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
