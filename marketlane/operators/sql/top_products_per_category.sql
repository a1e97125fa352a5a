-- Three best-selling linked products per category.
WITH units AS (
  SELECT l.product_id, SUM(l.quantity) AS units
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  GROUP BY l.product_id HAVING SUM(l.quantity) > 0
), ranked AS (
  SELECT k.category_id, u.product_id, CAST(u.units AS BIGINT) AS units,
         ROW_NUMBER() OVER (PARTITION BY k.category_id ORDER BY u.units DESC, u.product_id) AS rank
  FROM (SELECT DISTINCT product_id, category_id FROM product_categories) k
  JOIN units u ON u.product_id = k.product_id
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM ranked WHERE rank <= 3
