-- Each dish's runs of one daily price.
WITH daily AS (
    SELECT menu_id, order_time::DATE AS day, item_price
    FROM order_items JOIN restaurant_order ON id = order_id
    WHERE order_time IS NOT NULL AND item_price > 0
    GROUP BY 1, 2, 3
    QUALIFY
        row_number() OVER (PARTITION BY menu_id, day ORDER BY count(*) DESC, item_price DESC) = 1
),
changes AS (
    FROM daily
    QUALIFY item_price IS DISTINCT FROM lag(item_price) OVER (PARTITION BY menu_id ORDER BY day)
)
SELECT c.menu_id, c.day AS valid_from,
    lead(c.day) OVER (PARTITION BY c.menu_id ORDER BY c.day) AS valid_to,
    c.item_price AS price, coalesce(c.item_price = m.price, false) AS matches_menu
FROM changes c JOIN menu m ON m.id = c.menu_id
