-- Every order as a nested receipt.
WITH valued AS (
    SELECT o.*, coalesce(v.value, 0)::DECIMAL(38, 2) AS value
    FROM restaurant_order o
    LEFT JOIN (
        SELECT order_id, sum(quantity * item_price::DECIMAL(28, 2)) AS value
        FROM order_items GROUP BY order_id
    ) v ON v.order_id = o.id
),
entries AS (
    SELECT order_id, menu_id, name, item_price, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM order_items LEFT JOIN menu ON id = menu_id
    GROUP BY ALL
),
contents AS (
    SELECT order_id,
        list(struct_pack(menu_id, name, item_price, quantity)
            ORDER BY menu_id NULLS FIRST, item_price NULLS FIRST) AS lines
    FROM entries GROUP BY order_id
)
SELECT o.id AS order_id, coalesce(strftime(o.order_time, '%Y-%m'), 'unknown') AS month,
    o.order_number, c.client_code, w.full_name AS waiter_name,
    coalesce(l.lines, []) AS lines, o.value AS total
FROM valued o
LEFT JOIN restaurant_client c ON c.id = o.client_id
LEFT JOIN waiter w ON w.id = o.waiter_id
LEFT JOIN contents l ON l.order_id = o.id
