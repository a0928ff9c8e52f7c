WITH m AS (SELECT DISTINCT * FROM order_feed),
c AS (
  SELECT feed_line_id,
         NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS cu,
         NULLIF(regexp_replace(sales_rep_id, '^\s+|\s+$', '', 'g'), '') AS sr,
         NULLIF(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '') AS od,
         NULLIF(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '') AS pr,
         NULLIF(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '') AS qt,
         NULLIF(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), '') AS up,
         NULLIF(regexp_replace(discount, '^\s+|\s+$', '', 'g'), '') AS di
  FROM m
),
t AS (
  SELECT feed_line_id, cu, sr, od, pr, qt, up, di,
         CASE WHEN regexp_matches(cu, '^[0-9]+$') THEN TRY_CAST(cu AS BIGINT) END AS customer_id,
         CASE WHEN regexp_matches(sr, '^[0-9]+$') THEN TRY_CAST(sr AS BIGINT) END AS sales_rep_id,
         CASE WHEN regexp_matches(od, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(od AS DATE) END AS order_date,
         CASE WHEN regexp_matches(pr, '^[0-9]+$') THEN TRY_CAST(pr AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(qt, '^-?[0-9]+$') THEN TRY_CAST(qt AS INTEGER) END AS quantity,
         CASE WHEN regexp_matches(up, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(up AS DECIMAL(10,2)) END AS unit_price,
         CASE WHEN regexp_matches(di, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(di AS DECIMAL(5,2)) END AS discount
  FROM c
)
SELECT feed_line_id, customer_id, sales_rep_id, order_date, product_id, quantity, unit_price, discount,
       list_filter([
         CASE WHEN cu IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END,
         CASE WHEN sr IS NOT NULL AND sales_rep_id IS NULL THEN 'sales_rep_id' END,
         CASE WHEN od IS NOT NULL AND order_date IS NULL THEN 'order_date' END,
         CASE WHEN pr IS NOT NULL AND product_id IS NULL THEN 'product_id' END,
         CASE WHEN qt IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
         CASE WHEN up IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END,
         CASE WHEN di IS NOT NULL AND discount IS NULL THEN 'discount' END
       ], lambda x: x IS NOT NULL) AS failed
FROM t
