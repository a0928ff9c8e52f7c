SELECT 'customers' AS table_name, customer_id AS row_key, 'domain' AS rule, 'customer_type' AS column_name, customer_type AS value FROM customers WHERE customer_type IS NOT NULL AND customer_type NOT IN ('Enterprise', 'SMB', 'Individual')
UNION ALL
SELECT 'customers' AS table_name, customer_id AS row_key, 'domain' AS rule, 'status' AS column_name, status AS value FROM customers WHERE status IS NOT NULL AND status NOT IN ('Active', 'Inactive')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'order_status' AS column_name, order_status AS value FROM order_headers WHERE order_status IS NOT NULL AND order_status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'payment_method' AS column_name, payment_method AS value FROM order_headers WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Credit Card', 'Bank Transfer', 'Cash', 'Other')
UNION ALL
SELECT 'order_headers' AS table_name, order_id AS row_key, 'domain' AS rule, 'payment_status' AS column_name, payment_status AS value FROM order_headers WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Completed', 'Failed', 'Refunded')
UNION ALL
SELECT 'sales_targets' AS table_name, target_id AS row_key, 'domain' AS rule, 'target_period' AS column_name, target_period AS value FROM sales_targets WHERE target_period IS NOT NULL AND target_period NOT IN ('Daily', 'Monthly', 'Quarterly', 'Annual')
