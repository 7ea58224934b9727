-- Per table, the rows whose primary key is null or shared.
WITH declared (table_name, column_name, key_values) AS (
    SELECT 'restaurant_client', 'id', list(id) FROM restaurant_client
    UNION ALL SELECT 'waiter', 'id', list(id) FROM waiter
    UNION ALL SELECT 'restaurant_table', 'id', list(id) FROM restaurant_table
    UNION ALL SELECT 'menu', 'id', list(id) FROM menu
    UNION ALL SELECT 'ingredient', 'id', list(id) FROM ingredient
    UNION ALL SELECT 'restaurant_order', 'id', list(id) FROM restaurant_order
    UNION ALL SELECT 'reservation', 'id', list(id) FROM reservation
    UNION ALL SELECT 'call_log', 'cmd_seq', list(cmd_seq) FROM call_log
    UNION ALL SELECT 'load_feed', 'line_id', list(line_id) FROM load_feed
),
counted AS (
    SELECT table_name, key_value, count(*) AS holders
    FROM (SELECT table_name, unnest(key_values) AS key_value FROM declared)
    GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(sum(holders) FILTER (key_value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(holders) FILTER (key_value IS NOT NULL AND holders > 1), 0)::BIGINT
        AS repeated_rows
FROM declared LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_name
