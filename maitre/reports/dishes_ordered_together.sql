-- Pairs of dishes in at least five orders, found by listing every pair.
WITH items AS (
    SELECT order_id, menu_id, count(*) OVER (PARTITION BY menu_id) AS baskets
    FROM order_items WHERE order_id IS NOT NULL AND menu_id IS NOT NULL AND quantity >= 1
    GROUP BY order_id, menu_id
)
SELECT a.menu_id AS menu_id_a, b.menu_id AS menu_id_b, count(*) AS together,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets)
        AS lift
FROM items a JOIN items b ON b.order_id = a.order_id AND a.menu_id < b.menu_id
GROUP BY a.menu_id, b.menu_id, a.baskets, b.baskets HAVING count(*) >= 5
