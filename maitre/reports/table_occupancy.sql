-- Each table's arrivals and booked minutes per day, merging its bookings in order of time.
WITH bookings AS (
    SELECT DISTINCT table_id, id, planned_visit_at AS comes
    FROM reservation_tables JOIN reservation ON id = reservation_id
    WHERE status = 'active' AND table_id IS NOT NULL AND planned_visit_at IS NOT NULL
),
disjoint AS (
    SELECT *, unnest([comes::DATE, comes::DATE + 1]) AS visit_date,
        least(comes + INTERVAL 2 HOUR, lead(comes) OVER (PARTITION BY table_id ORDER BY comes)) goes
    FROM bookings
),
clipped AS (
    SELECT *, epoch_us(least(goes, visit_date + 1)) - epoch_us(greatest(comes, visit_date)) AS held
    FROM disjoint
)
SELECT table_id, visit_date, count(*) FILTER (visit_date = comes::DATE) AS arrivals,
    sum(greatest(held, 0)) / 60000000 AS booked_minutes
FROM clipped GROUP BY table_id, visit_date HAVING booked_minutes > 0
