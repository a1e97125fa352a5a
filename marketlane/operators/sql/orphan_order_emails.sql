-- Order emails that match no account.
SELECT lower(trim(email)) AS customer, CAST(COUNT(*) AS BIGINT) AS orders,
       MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM shop_orders
WHERE lower(trim(email)) NOT IN (SELECT lower(trim(email)) FROM accounts WHERE email IS NOT NULL)
GROUP BY 1
