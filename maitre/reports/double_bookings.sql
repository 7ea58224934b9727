-- Bookings that overlap others on their table, found by comparing every pair.
WITH bookings AS (
    SELECT DISTINCT table_id, id, planned_visit_at
    FROM reservation_tables JOIN reservation ON id = reservation_id
    WHERE status = 'active'
)
SELECT a.table_id, a.id AS reservation_id, a.planned_visit_at,
    count(*) AS conflicts, min(b.id) AS first_other_id
FROM bookings a
JOIN bookings b ON b.table_id = a.table_id AND b.id != a.id
    AND b.planned_visit_at > a.planned_visit_at - INTERVAL 2 HOUR
    AND b.planned_visit_at < a.planned_visit_at + INTERVAL 2 HOUR
GROUP BY ALL
