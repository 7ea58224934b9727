-- The orders and reservations that move to the archive, with their month and their child rows.
WITH counted AS (
    SELECT id, reservation_number[4:5] AS year_code, reservation_number[7:16]::BIGINT AS counter
    FROM reservation
    WHERE regexp_matches(reservation_number, '^БР/[0-9]{2}/')
        AND regexp_full_match(reservation_number[7:16], '[0-9]+')
),
last_of_year AS (SELECT id FROM counted QUALIFY counter = max(counter) OVER (PARTITION BY year_code))
SELECT 'restaurant_order' AS table_name, id AS row_id,
    date_trunc('month', order_time)::DATE AS month,
    (SELECT count(*) FROM order_items WHERE order_id = id) AS child_rows
FROM restaurant_order WHERE order_time < TIMESTAMP '2024-01-01'
UNION ALL
SELECT 'reservation', id, date_trunc('month', planned_visit_at)::DATE,
    (SELECT count(*) FROM reservation_tables WHERE reservation_id = id)
FROM reservation
WHERE planned_visit_at < TIMESTAMP '2024-01-01' AND id NOT IN (SELECT id FROM last_of_year)
