SELECT 'order_headers' AS table_name, x.order_id AS row_key, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(x.customer_id AS VARCHAR) AS value FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'order_headers' AS table_name, x.order_id AS row_key, 'foreign_key' AS rule, 'sales_rep_id' AS column_name, CAST(x.sales_rep_id AS VARCHAR) AS value FROM order_headers x WHERE x.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team p WHERE p.sales_rep_id = x.sales_rep_id)
UNION ALL
SELECT 'order_details' AS table_name, x.order_detail_id AS row_key, 'foreign_key' AS rule, 'order_id' AS column_name, CAST(x.order_id AS VARCHAR) AS value FROM order_details x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'order_details' AS table_name, x.order_detail_id AS row_key, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(x.product_id AS VARCHAR) AS value FROM order_details x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'sales_targets' AS table_name, x.target_id AS row_key, 'foreign_key' AS rule, 'sales_rep_id' AS column_name, CAST(x.sales_rep_id AS VARCHAR) AS value FROM sales_targets x WHERE x.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team p WHERE p.sales_rep_id = x.sales_rep_id)
