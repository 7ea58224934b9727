-- Every client's and order's business key after the backfill.
WITH migrated AS (
    SELECT 'restaurant_client' AS table_name, id,
        coalesce(client_code, MAP {1: 'IvanovII', 2: 'PetrovAA'}[id], format('Client_{}', id))
            AS business_key,
        client_code IS NULL AS backfilled
    FROM restaurant_client
    UNION ALL
    SELECT 'restaurant_order', id,
        coalesce(order_number, format('ЗКЗ-{}-23', lpad(id::VARCHAR, 9, '0'))), order_number IS NULL
    FROM restaurant_order
)
SELECT *, count(*) OVER (PARTITION BY table_name, business_key) > 1 AS clashes FROM migrated
