-- Stage-0 escrow state per order, amount in wei.
SELECT order_id, CAST(0 AS INTEGER) AS stage,
       CASE WHEN lower(address) LIKE '0x%' THEN lower(address) ELSE '0x' || lower(address) END AS customer_address,
       CAST(NULL AS VARCHAR) AS courier_address,
       CAST(price * 620000000000000 AS DECIMAL(38,0)) AS amount_wei
FROM shop_orders
