-- Products holding at least a thousandth of all units ordered.
WITH u AS (SELECT product_id, SUM(quantity) AS units FROM order_lines GROUP BY product_id)
SELECT product_id, CAST(units AS BIGINT) AS units_estimate FROM u
WHERE units >= 0.001 * (SELECT SUM(quantity) FROM order_lines)
