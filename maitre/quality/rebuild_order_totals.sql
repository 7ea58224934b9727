-- Each order's stored total against the sum of its lines.
WITH valued AS (
    SELECT o.*, coalesce(v.value, 0)::DECIMAL(38, 2) AS value
    FROM restaurant_order o
    LEFT JOIN (
        SELECT order_id, sum(quantity * item_price::DECIMAL(28, 2)) AS value
        FROM order_items GROUP BY order_id
    ) v ON v.order_id = o.id
)
SELECT id AS order_id, total_price AS stored_total, value AS line_total,
    CASE WHEN abs(value) > 99999999.99 THEN 'OVERFLOW' WHEN total_price IS NULL THEN 'MISSING'
        WHEN total_price != value THEN 'STALE' ELSE 'CURRENT' END AS verdict,
    if(abs(value) > 99999999.99, total_price, value)::DECIMAL(10, 2) AS total_price
FROM valued
