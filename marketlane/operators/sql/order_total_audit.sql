-- Orders whose stored total differs from the sum of their lines.
WITH t AS (SELECT order_id, SUM(price * quantity) AS line_total FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.price, CAST(COALESCE(t.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(o.price - COALESCE(t.line_total, 0) AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.price <> COALESCE(t.line_total, 0)
