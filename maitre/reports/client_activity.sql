-- Each client's orders, spend, reservations and cancellations.
WITH valued AS (
    SELECT o.*, coalesce(v.value, 0)::DECIMAL(38, 2) AS value
    FROM restaurant_order o
    LEFT JOIN (
        SELECT order_id, sum(quantity * item_price::DECIMAL(28, 2)) AS value
        FROM order_items GROUP BY order_id
    ) v ON v.order_id = o.id
)
SELECT c.id AS client_id, count(o.id) AS order_count, coalesce(sum(o.value), 0) AS spend,
    max(o.order_time) AS last_order_at,
    (SELECT count(*) FROM reservation r WHERE r.client_id = c.id) AS reservations,
    (SELECT count(*) FROM reservation r WHERE r.client_id = c.id AND r.status = 'cancelled')
        AS cancelled
FROM restaurant_client c LEFT JOIN valued o ON o.client_id = c.id
GROUP BY c.id
