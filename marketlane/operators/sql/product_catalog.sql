-- Each product with the sorted names of its distinct linked categories.
WITH links AS (SELECT DISTINCT product_id, category_id FROM product_categories),
named AS (
  SELECT l.product_id, list_sort(list(c.name)) AS categories
  FROM links l JOIN categories c ON c.category_id = l.category_id
  GROUP BY l.product_id
)
SELECT p.product_id, p.name, p.price, COALESCE(n.categories, []::VARCHAR[]) AS categories
FROM products p LEFT JOIN named n ON n.product_id = p.product_id
