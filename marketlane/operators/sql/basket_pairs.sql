-- Product pairs bought together in at least 20 orders.
WITH inc AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM inc a JOIN inc b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
