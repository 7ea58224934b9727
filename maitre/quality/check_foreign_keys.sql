-- Ids that child rows name and their parent table lacks.
WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'restaurant_order', 'client_id', client_id
    FROM restaurant_order ANTI JOIN restaurant_client p ON p.id = client_id
    UNION ALL
    SELECT 'reservation', 'client_id', client_id
    FROM reservation ANTI JOIN restaurant_client p ON p.id = client_id
    UNION ALL
    SELECT 'restaurant_order', 'waiter_id', waiter_id
    FROM restaurant_order ANTI JOIN waiter p ON p.id = waiter_id
    UNION ALL
    SELECT 'order_items', 'order_id', order_id
    FROM order_items ANTI JOIN restaurant_order p ON p.id = order_id
    UNION ALL
    SELECT 'order_items', 'menu_id', menu_id
    FROM order_items ANTI JOIN menu p ON p.id = menu_id
    UNION ALL
    SELECT 'menu_ingredient', 'menu_id', menu_id
    FROM menu_ingredient ANTI JOIN menu p ON p.id = menu_id
    UNION ALL
    SELECT 'menu_ingredient', 'ingredient_id', ingredient_id
    FROM menu_ingredient ANTI JOIN ingredient p ON p.id = ingredient_id
    UNION ALL
    SELECT 'reservation_tables', 'reservation_id', reservation_id
    FROM reservation_tables ANTI JOIN reservation p ON p.id = reservation_id
    UNION ALL
    SELECT 'reservation_tables', 'table_id', table_id
    FROM reservation_tables ANTI JOIN restaurant_table p ON p.id = table_id
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
