-- Units per product by order status.
SELECT p.product_id, p.name,
       CAST(SUM(CASE WHEN o.status = 'CREATED' THEN l.quantity ELSE 0 END) AS BIGINT) AS created_units,
       CAST(SUM(CASE WHEN o.status = 'PENDING' THEN l.quantity ELSE 0 END) AS BIGINT) AS pending_units,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS complete_units
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.name
