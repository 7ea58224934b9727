-- The decision on every call and feed line.
WITH procedures (op) AS (
    VALUES ('restaurant_table_insert'), ('reservation_insert_auto'), ('ingredient_delete'),
        ('menu_ingredient_insert'), ('order_add_item_recalc'), ('reservation_cancel'),
        ('reservation_item_insert')
),
requests (origin, request_id, role_name, is_known, for_managers) AS (
    SELECT 'call', cmd_seq, role_name, op IN (FROM procedures), op != 'ingredient_delete'
    FROM call_log
    UNION ALL
    SELECT 'feed', line_id, role_name,
        kind IN ('client', 'waiter', 'dining_table', 'dish', 'dish_delete', 'ingredient',
            'recipe_link', 'open_order', 'order_reset'),
        kind = 'dining_table'
    FROM load_feed
)
SELECT origin, request_id,
    CASE WHEN role_name IS NULL
            OR role_name NOT IN ('restaurant_admin', 'restaurant_manager', 'restaurant_waiter')
            THEN 'UNKNOWN_ROLE'
        WHEN NOT is_known THEN 'UNKNOWN_ACTION'
        WHEN role_name = 'restaurant_admin' THEN 'ALLOWED'
        WHEN role_name = 'restaurant_manager' AND for_managers THEN 'ALLOWED'
        ELSE 'DENIED' END AS decision
FROM requests
