-- Cancellation rate and median notice by month and lead time.
SELECT date_trunc('month', created_at)::DATE AS month,
    CASE WHEN planned_visit_at IS NULL OR planned_visit_at < created_at THEN 'unknown'
        WHEN planned_visit_at < created_at + INTERVAL 1 DAY THEN 'day'
        WHEN planned_visit_at < created_at + INTERVAL 7 DAY THEN 'week'
        WHEN planned_visit_at < created_at + INTERVAL 30 DAY THEN 'month'
        ELSE 'longer' END AS lead_band,
    count(*) AS reservations,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'cancelled') / count(*) AS cancel_rate,
    median(epoch_us(planned_visit_at) - epoch_us(cancelled_at)) FILTER (status = 'cancelled')
        / 3600000000 AS median_notice_hours
FROM reservation WHERE created_at IS NOT NULL
GROUP BY 1, 2
