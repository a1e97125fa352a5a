-- Order lines priced differently from the product's current price.
SELECT l.order_id, l.product_id, l.price AS order_price, p.price AS current_price,
       (CAST(l.price AS DOUBLE) - CAST(p.price AS DOUBLE)) / CAST(p.price AS DOUBLE) AS change
FROM order_lines l JOIN products p ON p.product_id = l.product_id
WHERE l.price <> p.price
