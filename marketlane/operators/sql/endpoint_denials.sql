-- Daily calls and denials per endpoint.
WITH need AS (
  SELECT endpoint, CAST(ts AS DATE) AS day,
         COALESCE(list_contains(roles, CASE
              WHEN endpoint IN ('update', 'product_statistics', 'category_statistics') THEN 'owner'
              WHEN endpoint IN ('search', 'order', 'status', 'delivered', 'pay') THEN 'customer'
              WHEN endpoint IN ('orders_to_deliver', 'pick_up_order') THEN 'courier' END), false) AS allowed
  FROM api_calls
)
SELECT endpoint, day, CAST(COUNT(*) AS BIGINT) AS calls, CAST(COUNT(*) FILTER (WHERE NOT allowed) AS BIGINT) AS denied
FROM need GROUP BY endpoint, day
