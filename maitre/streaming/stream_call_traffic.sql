-- Calls per sliding window and procedure once the whole log has arrived.
WITH procedures (op) AS (
    VALUES ('restaurant_table_insert'), ('reservation_insert_auto'), ('ingredient_delete'),
        ('menu_ingredient_insert'), ('order_add_item_recalc'), ('reservation_cancel'),
        ('reservation_item_insert')
),
executable (role_name, op) AS (
    SELECT 'restaurant_admin', op FROM procedures
    UNION ALL SELECT 'restaurant_manager', op FROM procedures WHERE op != 'ingredient_delete'
),
spread AS (
    SELECT c.op, c.sent_at, e.op IS NULL AS is_denied, unnest([0, 15, 30, 45]) AS minutes_back
    FROM call_log c LEFT JOIN executable e ON e.role_name = c.role_name AND e.op = c.op
    WHERE c.sent_at IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(minutes_back) AS window_start, op,
    count(*) AS calls, count(*) FILTER (is_denied) AS denied
FROM spread GROUP BY ALL
