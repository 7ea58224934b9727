-- The table privileges that each executable procedure needs, and which are lacking.
WITH procedures (op) AS (
    VALUES ('restaurant_table_insert'), ('reservation_insert_auto'), ('ingredient_delete'),
        ('menu_ingredient_insert'), ('order_add_item_recalc'), ('reservation_cancel'),
        ('reservation_item_insert')
),
executable (role_name, op) AS (
    SELECT 'restaurant_admin', op FROM procedures
    UNION ALL SELECT 'restaurant_manager', op FROM procedures WHERE op != 'ingredient_delete'
),
-- The initials of the privileges that the manager and the waiter hold. The admin holds all four.
matrix (table_name, manager, waiter) AS (
    VALUES ('restaurant_client', 'S', 'S'), ('waiter', '', ''), ('restaurant_table', 'SIU', 'S'),
        ('menu', 'S', 'S'), ('ingredient', 'S', ''), ('menu_ingredient', 'S', ''),
        ('restaurant_order', 'SIU', 'S'), ('order_items', 'SIU', 'S'), ('reservation', 'SIU', 'S'),
        ('reservation_tables', 'SIU', 'S'), ('reservation_items', 'SIU', 'S')
),
possible AS (SELECT *, unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS privilege FROM matrix),
held (role_name, table_name, privilege) AS (
    SELECT 'restaurant_admin', table_name, privilege FROM possible
    UNION ALL
    SELECT 'restaurant_manager', table_name, privilege FROM possible
    WHERE contains(manager, privilege[1])
    UNION ALL
    SELECT 'restaurant_waiter', table_name, privilege FROM possible
    WHERE contains(waiter, privilege[1])
),
needs AS (
    SELECT op, privilege, unnest(table_names) AS table_name
    FROM (VALUES
        ('restaurant_table_insert', 'SELECT', ['restaurant_table']),
        ('restaurant_table_insert', 'INSERT', ['restaurant_table']),
        ('reservation_insert_auto', 'SELECT',
            ['restaurant_client', 'restaurant_table', 'reservation']),
        ('reservation_insert_auto', 'INSERT', ['reservation', 'reservation_tables']),
        ('ingredient_delete', 'SELECT', ['ingredient', 'menu_ingredient']),
        ('ingredient_delete', 'DELETE', ['ingredient']),
        ('menu_ingredient_insert', 'SELECT', ['menu', 'ingredient', 'menu_ingredient']),
        ('menu_ingredient_insert', 'INSERT', ['menu_ingredient']),
        ('order_add_item_recalc', 'SELECT', ['restaurant_order', 'menu', 'order_items']),
        ('order_add_item_recalc', 'INSERT', ['order_items']),
        ('order_add_item_recalc', 'UPDATE', ['restaurant_order']),
        ('reservation_cancel', 'SELECT', ['reservation']),
        ('reservation_cancel', 'UPDATE', ['reservation']),
        ('reservation_item_insert', 'SELECT', ['reservation', 'menu']),
        ('reservation_item_insert', 'INSERT', ['reservation_items'])
    ) AS listed (op, privilege, table_names)
)
SELECT e.role_name, e.op, n.table_name, n.privilege, h.role_name IS NULL AS is_gap,
    (SELECT count(*) FROM call_log c WHERE c.role_name = e.role_name AND c.op = e.op) AS calls
FROM executable e
JOIN needs n ON n.op = e.op
LEFT JOIN held h
    ON h.role_name = e.role_name AND h.table_name = n.table_name AND h.privilege = n.privilege
