-- Rows whose business key is null.
WITH business_keys (table_name, column_name, row_id, key_value) AS (
    SELECT 'restaurant_client', 'client_code', id, client_code FROM restaurant_client
    UNION ALL SELECT 'restaurant_order', 'order_number', id, order_number FROM restaurant_order
    UNION ALL SELECT 'reservation', 'reservation_number', id, reservation_number FROM reservation
    UNION ALL SELECT 'restaurant_table', 'table_number', id, table_number FROM restaurant_table
    UNION ALL SELECT 'menu', 'name', id, name FROM menu
    UNION ALL SELECT 'ingredient', 'name', id, name FROM ingredient
    UNION ALL SELECT 'waiter', 'full_name', id, full_name FROM waiter
)
SELECT table_name, column_name, row_id FROM business_keys WHERE key_value IS NULL
