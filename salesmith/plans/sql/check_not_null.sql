SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'company_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM customers WHERE company_name IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'email' AS column_name, CAST(NULL AS VARCHAR) AS value FROM customers WHERE email IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'postal_code' AS column_name, CAST(NULL AS VARCHAR) AS value FROM customers WHERE postal_code IS NULL
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'country' AS column_name, CAST(NULL AS VARCHAR) AS value FROM customers WHERE country IS NULL
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'not_null' AS rule, 'first_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_team WHERE first_name IS NULL
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'not_null' AS rule, 'last_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_team WHERE last_name IS NULL
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'not_null' AS rule, 'email' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_team WHERE email IS NULL
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'not_null' AS rule, 'hire_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_team WHERE hire_date IS NULL
UNION ALL
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'not_null' AS rule, 'province' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_team WHERE province IS NULL
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'not_null' AS rule, 'product_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM products WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'not_null' AS rule, 'category' AS column_name, CAST(NULL AS VARCHAR) AS value FROM products WHERE category IS NULL
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'not_null' AS rule, 'unit_price' AS column_name, CAST(NULL AS VARCHAR) AS value FROM products WHERE unit_price IS NULL
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'not_null' AS rule, 'cost_price' AS column_name, CAST(NULL AS VARCHAR) AS value FROM products WHERE cost_price IS NULL
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'not_null' AS rule, 'quantity' AS column_name, CAST(NULL AS VARCHAR) AS value FROM order_details WHERE quantity IS NULL
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'not_null' AS rule, 'unit_price' AS column_name, CAST(NULL AS VARCHAR) AS value FROM order_details WHERE unit_price IS NULL
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'not_null' AS rule, 'target_period' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_targets WHERE target_period IS NULL
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'not_null' AS rule, 'start_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_targets WHERE start_date IS NULL
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'not_null' AS rule, 'end_date' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_targets WHERE end_date IS NULL
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'not_null' AS rule, 'revenue_target' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_targets WHERE revenue_target IS NULL
