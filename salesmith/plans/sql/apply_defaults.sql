SELECT signup_id,
       CASE WHEN list_contains(omitted, 'company_name') THEN 'Individual' ELSE company_name END AS company_name,
       CASE WHEN list_contains(omitted, 'customer_type') THEN 'Individual' ELSE customer_type END AS customer_type,
       CASE WHEN list_contains(omitted, 'created_date') THEN '2025-01-06' ELSE created_date END AS created_date,
       CASE WHEN list_contains(omitted, 'status') THEN 'Active' ELSE status END AS status
FROM (SELECT DISTINCT ON (signup_id) * FROM signup_batches)
