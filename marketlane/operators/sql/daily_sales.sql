-- Orders, delivered orders, units and gross line value per creation day.
WITH t AS (SELECT order_id, SUM(quantity) AS units, SUM(price * quantity) AS gross FROM order_lines GROUP BY order_id)
SELECT CAST(o.created_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE o.status = 'COMPLETE') AS BIGINT) AS complete_orders,
       CAST(COALESCE(SUM(t.units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(t.gross), 0) AS DECIMAL(38,2)) AS gross
FROM shop_orders o LEFT JOIN t ON t.order_id = o.order_id
GROUP BY 1
