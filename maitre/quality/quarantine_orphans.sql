-- The number of rows kept and removed, by table and verdict.
WITH judged_orders AS (
    SELECT o.id,
        CASE WHEN o.client_id IS DISTINCT FROM c.id THEN 'NO_CLIENT'
            WHEN o.waiter_id IS DISTINCT FROM w.id THEN 'NO_WAITER' ELSE 'KEPT' END AS verdict
    FROM restaurant_order o
    LEFT JOIN restaurant_client c ON c.id = o.client_id
    LEFT JOIN waiter w ON w.id = o.waiter_id
),
judged_reservations AS (
    SELECT r.id, if(r.client_id IS DISTINCT FROM c.id, 'NO_CLIENT', 'KEPT') AS verdict
    FROM reservation r LEFT JOIN restaurant_client c ON c.id = r.client_id
),
verdicts (table_name, verdict) AS (
    SELECT 'restaurant_order', verdict FROM judged_orders
    UNION ALL SELECT 'reservation', verdict FROM judged_reservations
    UNION ALL
    SELECT 'order_items',
        CASE WHEN i.order_id IS DISTINCT FROM o.id THEN 'NO_ORDER'
            WHEN o.verdict != 'KEPT' THEN 'PARENT_REMOVED'
            WHEN i.menu_id IS DISTINCT FROM m.id THEN 'NO_DISH' ELSE 'KEPT' END
    FROM order_items i
    LEFT JOIN judged_orders o ON o.id = i.order_id
    LEFT JOIN menu m ON m.id = i.menu_id
    UNION ALL
    SELECT 'reservation_tables',
        CASE WHEN l.reservation_id IS DISTINCT FROM r.id THEN 'NO_RESERVATION'
            WHEN r.verdict != 'KEPT' THEN 'PARENT_REMOVED'
            WHEN l.table_id IS DISTINCT FROM t.id THEN 'NO_TABLE' ELSE 'KEPT' END
    FROM reservation_tables l
    LEFT JOIN judged_reservations r ON r.id = l.reservation_id
    LEFT JOIN restaurant_table t ON t.id = l.table_id
)
SELECT *, count(*) AS row_count FROM verdicts GROUP BY ALL
