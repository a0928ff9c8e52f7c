SELECT 'order_headers' AS table_name, h.order_id AS row_key, 'order_without_lines' AS rule, 'order_id' AS column_name, CAST(h.order_id AS VARCHAR) AS value
FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = h.order_id)
UNION ALL SELECT 'order_headers', order_id, 'order_customer_missing', 'customer_id', CAST(customer_id AS VARCHAR) FROM order_headers WHERE customer_id IS NULL
UNION ALL SELECT 'order_headers', order_id, 'order_date_missing', 'order_date', CAST(order_date AS VARCHAR) FROM order_headers WHERE order_date IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_order_missing', 'order_id', CAST(order_id AS VARCHAR) FROM order_details WHERE order_id IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_product_missing', 'product_id', CAST(product_id AS VARCHAR) FROM order_details WHERE product_id IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_discount_missing', 'discount', CAST(discount AS VARCHAR) FROM order_details WHERE discount IS NULL
UNION ALL SELECT 'products', product_id, 'product_zero_price', 'unit_price', CAST(unit_price AS VARCHAR) FROM products WHERE unit_price = 0
UNION ALL SELECT 'sales_team', s.sales_rep_id, 'unknown_manager', 'manager_id', CAST(s.manager_id AS VARCHAR) FROM sales_team s
  WHERE s.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team m WHERE m.sales_rep_id = s.manager_id)
