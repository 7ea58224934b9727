-- Requested keys that match a stored key only when case and blanks are ignored.
WITH requested (table_name, name) AS (
    SELECT 'restaurant_client', client_code FROM call_log
    WHERE op IN ('reservation_insert_auto')
    UNION ALL
    SELECT 'restaurant_table', table_number FROM call_log
    WHERE op IN ('restaurant_table_insert', 'reservation_insert_auto')
    UNION ALL
    SELECT 'menu', menu_name FROM call_log
    WHERE op IN ('menu_ingredient_insert', 'order_add_item_recalc', 'reservation_item_insert')
    UNION ALL
    SELECT 'ingredient', ingredient_name FROM call_log
    WHERE op IN ('ingredient_delete', 'menu_ingredient_insert')
    UNION ALL
    SELECT 'restaurant_order', order_number FROM call_log
    WHERE op IN ('order_add_item_recalc')
    UNION ALL
    SELECT 'reservation', reservation_number FROM call_log
    WHERE op IN ('reservation_cancel', 'reservation_item_insert')
),
held (table_name, name, id) AS (
    SELECT 'restaurant_client', client_code, id FROM restaurant_client
    UNION ALL SELECT 'restaurant_table', table_number, id FROM restaurant_table
    UNION ALL SELECT 'menu', name, id FROM menu
    UNION ALL SELECT 'ingredient', name, id FROM ingredient
    UNION ALL SELECT 'restaurant_order', order_number, id FROM restaurant_order
    UNION ALL SELECT 'reservation', reservation_number, id FROM reservation
),
missed AS (
    SELECT *, count(*) AS calls FROM requested ANTI JOIN held USING (table_name, name) GROUP BY ALL
)
SELECT m.table_name, m.name AS requested_key, m.calls, count(DISTINCT h.name) AS candidates,
    arg_min(h.name, h.id) AS suggested_key, min(h.id) AS row_id
FROM missed m
JOIN held h ON h.table_name = m.table_name
    AND lower(regexp_replace(h.name, '[\s\p{Z}]', '', 'g'))
        = lower(regexp_replace(m.name, '[\s\p{Z}]', '', 'g'))
GROUP BY ALL
