-- Each day's arrivals and its highest number of seated guests.
WITH arrivals AS (
    SELECT planned_visit_at AS moment, count(*) AS parties, sum(guests_count) AS guests
    FROM reservation
    WHERE status = 'active' AND planned_visit_at IS NOT NULL AND guests_count >= 1
    GROUP BY ALL
),
loads AS (
    SELECT a.*, sum(b.guests) AS seated
    FROM arrivals a
    JOIN arrivals b ON b.moment <= a.moment AND b.moment > a.moment - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT moment::DATE AS visit_date, sum(parties)::BIGINT AS parties, sum(guests)::BIGINT AS guests,
    max(seated)::BIGINT AS peak_guests, first(moment ORDER BY seated DESC, moment) AS peak_at
FROM loads GROUP BY ALL
