-- The clients left once those with one passport are merged, with all that refers to each.
WITH member AS (
    SELECT *, if(coalesce(trim(passport, ' '), '') = '', id,
        min(id) OVER (PARTITION BY trim(passport, ' '))) AS survivor,
        (SELECT count(*) FROM restaurant_order o WHERE o.client_id = c.id) AS orders,
        (SELECT count(*) FROM reservation r WHERE r.client_id = c.id) AS bookings
    FROM restaurant_client c
)
SELECT survivor AS client_id,
    any_value(client_code ORDER BY id) AS client_code,
    any_value(full_name ORDER BY id) AS full_name,
    any_value(card_number ORDER BY id) AS card_number,
    count(*) AS registrations,
    sum(orders)::BIGINT AS order_count,
    sum(bookings)::BIGINT AS reservations
FROM member GROUP BY survivor
