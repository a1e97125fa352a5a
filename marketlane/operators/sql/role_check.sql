-- Whether each call's role claims allow its endpoint.
WITH need AS (
  SELECT seq, endpoint, roles,
         CASE WHEN endpoint IN ('update', 'product_statistics', 'category_statistics') THEN 'owner'
              WHEN endpoint IN ('search', 'order', 'status', 'delivered', 'pay') THEN 'customer'
              WHEN endpoint IN ('orders_to_deliver', 'pick_up_order') THEN 'courier' END AS role
  FROM api_calls
)
SELECT seq, endpoint, COALESCE(list_contains(roles, role), false) AS allowed,
       CASE WHEN COALESCE(list_contains(roles, role), false) THEN NULL ELSE 'Missing Authorization Header' END AS message
FROM need
