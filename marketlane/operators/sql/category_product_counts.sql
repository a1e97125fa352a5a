-- Distinct existing products linked to each category.
SELECT c.category_id, c.name,
       CAST(COUNT(DISTINCT p.product_id) AS BIGINT) AS products
FROM categories c
LEFT JOIN product_categories pc ON pc.category_id = c.category_id
LEFT JOIN products p ON p.product_id = pc.product_id
GROUP BY c.category_id, c.name
