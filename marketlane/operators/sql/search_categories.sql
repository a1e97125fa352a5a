-- With no terms: every category holding an existing product.
SELECT c.category_id, c.name FROM categories c
WHERE EXISTS (SELECT 1 FROM product_categories pc JOIN products p ON p.product_id = pc.product_id
              WHERE pc.category_id = c.category_id)
