-- Per customer email (trimmed, lower case): orders, deliveries, spend, span, account.
WITH per AS (
  SELECT lower(trim(email)) AS customer, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE status = 'COMPLETE') AS complete_orders,
         SUM(price) FILTER (WHERE status = 'COMPLETE') AS spent,
         MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
  FROM shop_orders GROUP BY 1
), acc AS (SELECT DISTINCT lower(trim(email)) AS customer FROM accounts)
SELECT per.customer, CAST(orders AS BIGINT) AS orders, CAST(complete_orders AS BIGINT) AS complete_orders,
       CAST(COALESCE(spent, 0) AS DECIMAL(38,2)) AS spent, first_order_at, last_order_at,
       acc.customer IS NOT NULL AS has_account
FROM per LEFT JOIN acc ON acc.customer = per.customer
