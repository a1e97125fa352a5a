-- Every category ranked by delivered units, then name, then id.
WITH delivered AS (
  SELECT pc.category_id, SUM(l.quantity) AS units
  FROM order_lines l
  JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_categories pc ON pc.product_id = l.product_id
  GROUP BY pc.category_id
), every AS (
  SELECT c.category_id, c.name, CAST(COALESCE(d.units, 0) AS BIGINT) AS delivered_count
  FROM categories c LEFT JOIN delivered d ON d.category_id = c.category_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY delivered_count DESC, name ASC, category_id ASC) AS BIGINT) AS rank,
       category_id, name, delivered_count
FROM every
