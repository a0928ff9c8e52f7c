SELECT c.customer_id, c.company_name, c.contact_name, c.email, c.phone, c.address, c.city, c.province, c.postal_code, c.country, c.customer_type, c.created_date,
       CASE WHEN c.email IN (SELECT match_text FROM change_requests WHERE entity = 'customer' AND action = 'deactivate' AND match_text IS NOT NULL)
            THEN 'Inactive' ELSE c.status END AS status
FROM customers c
