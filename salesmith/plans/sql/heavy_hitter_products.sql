SELECT product_id, count(*) AS est_lines FROM order_details WHERE product_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details WHERE product_id IS NOT NULL)
