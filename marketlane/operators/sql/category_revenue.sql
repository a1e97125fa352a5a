-- Delivered units and revenue per category over distinct links.
WITH links AS (SELECT DISTINCT product_id, category_id FROM product_categories),
done AS (
  SELECT l.product_id, SUM(l.quantity) AS units, SUM(l.price * l.quantity) AS revenue
  FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  GROUP BY l.product_id
), per AS (
  SELECT k.category_id, SUM(d.units) AS units, SUM(d.revenue) AS revenue
  FROM done d JOIN links k ON k.product_id = d.product_id GROUP BY k.category_id
)
SELECT c.category_id, c.name, CAST(COALESCE(per.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(per.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM categories c LEFT JOIN per ON per.category_id = c.category_id
