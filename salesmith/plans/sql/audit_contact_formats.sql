SELECT 'customers' AS table_name, customer_id AS row_key, 'email_format' AS rule, 'email' AS column_name, email AS value
FROM customers WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s.]+$')
UNION ALL
SELECT 'customers', customer_id, 'phone_digits', 'phone', phone
FROM customers WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) <> 10
