-- CREATED orders still unpaid 7 days before the latest order time.
WITH latest AS (SELECT MAX(created_at) AS t FROM shop_orders)
SELECT o.order_id, o.email, o.created_at, o.price, e.stage,
       CAST(floor(date_diff('microsecond', o.created_at, latest.t) / 86400000000.0) AS BIGINT) AS age_days
FROM shop_orders o CROSS JOIN latest LEFT JOIN escrow_contracts e ON e.order_id = o.order_id
WHERE o.status = 'CREATED' AND (e.stage IS NULL OR e.stage = 0) AND o.created_at <= latest.t - INTERVAL 7 DAY
