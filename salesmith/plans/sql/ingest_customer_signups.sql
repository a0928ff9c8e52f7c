WITH s AS (SELECT DISTINCT ON (signup_id) * FROM signup_batches),
d AS (
  SELECT signup_id, received_at, contact_name, email, phone, address, city, province, postal_code, country,
         CASE WHEN list_contains(omitted, 'company_name') THEN 'Individual' ELSE company_name END AS company_name,
         CASE WHEN list_contains(omitted, 'customer_type') THEN 'Individual' ELSE customer_type END AS customer_type,
         CASE WHEN list_contains(omitted, 'created_date') THEN '2025-01-06' ELSE created_date END AS created_date,
         CASE WHEN list_contains(omitted, 'status') THEN 'Active' ELSE status END AS status
  FROM s
),
k AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM d),
f AS (
  SELECT *, CASE WHEN ek IS NULL THEN NULL ELSE row_number() OVER (PARTITION BY ek ORDER BY received_at, signup_id) END AS rn
  FROM k
),
e AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN company_name IS NULL THEN 'not_null:company_name' END,
      CASE WHEN email IS NULL THEN 'not_null:email' END,
      CASE WHEN postal_code IS NULL THEN 'not_null:postal_code' END,
      CASE WHEN country IS NULL THEN 'not_null:country' END,
      CASE WHEN customer_type IS NOT NULL AND customer_type NOT IN ('Enterprise', 'SMB', 'Individual') THEN 'domain:customer_type' END,
      CASE WHEN status IS NOT NULL AND status NOT IN ('Active', 'Inactive') THEN 'domain:status' END,
      CASE WHEN created_date IS NOT NULL AND NOT (regexp_matches(created_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(created_date AS DATE) IS NOT NULL) THEN 'type:created_date' END,
      CASE WHEN ek IS NOT NULL AND (rn > 1 OR ek IN (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM customers WHERE email IS NOT NULL)) THEN 'unique:email' END
    ], lambda x: x IS NOT NULL)) AS errors
  FROM f
)
SELECT signup_id,
       (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY received_at, signup_id) AS customer_id,
       company_name, contact_name, email, phone, address, city, province, postal_code, country, customer_type,
       CAST(created_date AS DATE) AS created_date, status
FROM e WHERE len(errors) = 0
