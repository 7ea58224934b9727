-- Each ingredient's monthly portions, dishes and orders.
SELECT date_trunc('month', o.order_time)::DATE AS month, l.ingredient_id,
    sum(i.quantity)::BIGINT AS portions,
    count(DISTINCT i.menu_id) AS dish_count, count(DISTINCT o.id) AS order_count
FROM order_items i
JOIN restaurant_order o ON o.id = i.order_id
JOIN (SELECT DISTINCT * FROM menu_ingredient) l ON l.menu_id = i.menu_id
WHERE o.order_time IS NOT NULL AND i.quantity >= 1
GROUP BY ALL
