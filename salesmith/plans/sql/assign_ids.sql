SELECT signup_id, (SELECT max(customer_id) FROM customers) + row_number() OVER (ORDER BY received_at, signup_id) AS customer_id
FROM (SELECT DISTINCT ON (signup_id) signup_id, received_at FROM signup_batches)
