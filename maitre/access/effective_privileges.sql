-- Every single privilege, with the calls made under each procedure grant.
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
)
SELECT role_name, 'procedure' AS object_type, op AS object_name, 'EXECUTE' AS privilege,
    count(cmd_seq) AS calls
FROM executable LEFT JOIN call_log USING (role_name, op) GROUP BY role_name, op
UNION ALL
SELECT role_name, 'table', table_name, privilege, NULL FROM held
UNION ALL
SELECT DISTINCT role_name, 'schema', 'public', 'USAGE', NULL::BIGINT FROM held
UNION ALL
SELECT role_name, 'sequence', 'ingredient_id_seq', unnest(['USAGE', 'SELECT']), NULL
FROM (VALUES ('restaurant_admin'), ('restaurant_manager')) AS roles (role_name)
