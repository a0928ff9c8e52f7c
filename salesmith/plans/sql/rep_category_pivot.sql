SELECT h.sales_rep_id,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Electronics' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS electronics,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Office Supplies' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS office_supplies,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Furniture' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS furniture,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Tools' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS tools,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Software' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS software,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Networking' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS networking,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Peripherals' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS peripherals,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Storage' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS storage,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Services' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS services,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Accessories' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS accessories,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Cleaning' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS cleaning,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND p.category = 'Safety' THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS safety,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NOT NULL AND (p.category IS NULL OR p.category NOT IN ('Electronics', 'Office Supplies', 'Furniture', 'Tools', 'Software', 'Networking', 'Peripherals', 'Storage', 'Services', 'Accessories', 'Cleaning', 'Safety')) THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS other_categories,
       CAST(COALESCE(SUM(CASE WHEN p.product_id IS NULL THEN d.quantity * d.unit_price * (1 - d.discount * 0.01) END), 0) AS DECIMAL(38,6)) AS no_product
FROM order_headers h JOIN order_details d ON h.order_id = d.order_id LEFT JOIN products p ON d.product_id = p.product_id
WHERE h.order_status <> 'Cancelled' AND h.sales_rep_id IS NOT NULL
GROUP BY h.sales_rep_id
