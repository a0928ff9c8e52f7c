WITH v AS (
(SELECT 'customers' AS table_name, customer_id AS row_key, 'not_null' AS rule, 'company_name' AS column_name, CAST(NULL AS VARCHAR) AS value FROM customers WHERE company_name IS NULL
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
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'not_null' AS rule, 'revenue_target' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sales_targets WHERE revenue_target IS NULL)
UNION ALL
(SELECT 'customers' AS table_name, customer_id AS row_key, 'unique' AS rule, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM customers WHERE customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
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
SELECT 'sales_team' AS table_name, sales_rep_id AS row_key, 'unique' AS rule, 'email' AS column_name, CAST(email AS VARCHAR) AS value FROM sales_team WHERE email IN (SELECT email FROM sales_team WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
UNION ALL
(SELECT 'customers' AS table_name, customer_id AS row_key, 'domain' AS rule, 'customer_type' AS column_name, customer_type AS value FROM customers WHERE customer_type IS NOT NULL AND customer_type NOT IN ('Enterprise', 'SMB', 'Individual')
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'domain' AS rule, 'status' AS column_name, status AS value FROM customers WHERE status IS NOT NULL AND status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'order_status' AS column_name, order_status AS value FROM order_headers WHERE order_status IS NOT NULL AND order_status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'payment_method' AS column_name, payment_method AS value FROM order_headers WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Bank Transfer', 'Cash', 'Other')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'payment_status' AS column_name, payment_status AS value FROM order_headers WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Completed', 'Failed', 'Refunded')
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'domain' AS rule, 'target_period' AS column_name, target_period AS value FROM sales_targets WHERE target_period IS NOT NULL AND target_period NOT IN ('Daily', 'Monthly', 'Quarterly', 'Annual'))
UNION ALL
(SELECT 'products' AS table_name, product_id AS row_key, 'range' AS rule, 'unit_price' AS column_name, CAST(unit_price AS VARCHAR) AS value FROM products WHERE unit_price < 0
UNION ALL
SELECT 'products' AS table_name, product_id AS row_key, 'range' AS rule, 'cost_price' AS column_name, CAST(cost_price AS VARCHAR) AS value FROM products WHERE cost_price < 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'quantity' AS column_name, CAST(quantity AS VARCHAR) AS value FROM order_details WHERE quantity <= 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'unit_price' AS column_name, CAST(unit_price AS VARCHAR) AS value FROM order_details WHERE unit_price < 0
UNION ALL
SELECT 'order_details' AS table_name, order_detail_id AS row_key, 'range' AS rule, 'discount' AS column_name, CAST(discount AS VARCHAR) AS value FROM order_details WHERE discount < 0 OR discount > 100)
UNION ALL
(SELECT 'order_headers' AS table_name, x.order_id AS row_key, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(x.customer_id AS VARCHAR) AS value FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
UNION ALL
SELECT 'order_headers' AS table_name, x.order_id AS row_key, 'foreign_key' AS rule, 'sales_rep_id' AS column_name, CAST(x.sales_rep_id AS VARCHAR) AS value FROM order_headers x WHERE x.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team p WHERE p.sales_rep_id = x.sales_rep_id)
UNION ALL
SELECT 'order_details' AS table_name, x.order_detail_id AS row_key, 'foreign_key' AS rule, 'order_id' AS column_name, CAST(x.order_id AS VARCHAR) AS value FROM order_details x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = x.order_id)
UNION ALL
SELECT 'order_details' AS table_name, x.order_detail_id AS row_key, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(x.product_id AS VARCHAR) AS value FROM order_details x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'sales_targets' AS table_name, x.target_id AS row_key, 'foreign_key' AS rule, 'sales_rep_id' AS column_name, CAST(x.sales_rep_id AS VARCHAR) AS value FROM sales_targets x WHERE x.sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team p WHERE p.sales_rep_id = x.sales_rep_id))
UNION ALL
(SELECT 'customers' AS table_name, customer_id AS row_key, 'email_format' AS rule, 'email' AS column_name, email AS value
FROM customers WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s.]+$')
UNION ALL
SELECT 'customers', customer_id, 'phone_digits', 'phone', phone
FROM customers WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) <> 10)
UNION ALL
(SELECT 'order_headers' AS table_name, h.order_id AS row_key, 'order_without_lines' AS rule, 'order_id' AS column_name, CAST(h.order_id AS VARCHAR) AS value
FROM order_headers h WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = h.order_id)
UNION ALL SELECT 'order_headers', order_id, 'order_customer_missing', 'customer_id', CAST(customer_id AS VARCHAR) FROM order_headers WHERE customer_id IS NULL
UNION ALL SELECT 'order_headers', order_id, 'order_date_missing', 'order_date', CAST(order_date AS VARCHAR) FROM order_headers WHERE order_date IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_order_missing', 'order_id', CAST(order_id AS VARCHAR) FROM order_details WHERE order_id IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_product_missing', 'product_id', CAST(product_id AS VARCHAR) FROM order_details WHERE product_id IS NULL
UNION ALL SELECT 'order_details', order_detail_id, 'line_discount_missing', 'discount', CAST(discount AS VARCHAR) FROM order_details WHERE discount IS NULL
UNION ALL SELECT 'products', product_id, 'product_zero_price', 'unit_price', CAST(unit_price AS VARCHAR) FROM products WHERE unit_price = 0
UNION ALL SELECT 'sales_team', s.sales_rep_id, 'unknown_manager', 'manager_id', CAST(s.manager_id AS VARCHAR) FROM sales_team s
  WHERE s.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_team m WHERE m.sales_rep_id = s.manager_id))
), n AS (
  SELECT 'customers' AS table_name, count(*) AS table_rows FROM customers
  UNION ALL SELECT 'sales_team', count(*) FROM sales_team
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'order_headers', count(*) FROM order_headers
  UNION ALL SELECT 'order_details', count(*) FROM order_details
  UNION ALL SELECT 'sales_targets', count(*) FROM sales_targets
)
SELECT v.table_name, v.rule, v.column_name, count(*) AS violations, count(DISTINCT v.row_key) AS rows_affected, any_value(n.table_rows) AS table_rows
FROM v JOIN n ON v.table_name = n.table_name
GROUP BY v.table_name, v.rule, v.column_name
