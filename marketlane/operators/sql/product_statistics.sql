-- Units delivered and waiting per product name.
SELECT p.name,
       CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status = 'CREATED' THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY p.name
