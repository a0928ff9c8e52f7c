SELECT 'products' AS table_name, product_id AS row_key, 'range' AS rule, 'unit_price' AS column_name, CAST(unit_price AS VARCHAR) AS value FROM products WHERE unit_price < 0
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'range' AS rule, 'cost_price' AS column_name, CAST(cost_price AS VARCHAR) AS value FROM products WHERE cost_price < 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'quantity' AS column_name, CAST(quantity AS VARCHAR) AS value FROM order_details WHERE quantity <= 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'unit_price' AS column_name, CAST(unit_price AS VARCHAR) AS value FROM order_details WHERE unit_price < 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'discount' AS column_name, CAST(discount AS VARCHAR) AS value FROM order_details WHERE discount < 0 OR discount > 100
