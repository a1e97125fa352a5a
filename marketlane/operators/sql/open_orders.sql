-- Orders waiting for pickup.
SELECT order_id, email FROM shop_orders WHERE status = 'CREATED'
