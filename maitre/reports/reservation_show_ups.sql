-- Each active reservation with its client's nearest order.
SELECT DISTINCT ON (r.id) r.id AS reservation_id, o.id IS NOT NULL AS showed_up, o.id AS order_id,
    epoch_us(o.order_time) - epoch_us(r.planned_visit_at) AS delay_micros
FROM reservation r
LEFT JOIN restaurant_order o ON o.client_id = r.client_id
    AND o.order_time >= r.planned_visit_at - INTERVAL 1 HOUR
    AND o.order_time <= r.planned_visit_at + INTERVAL 2 HOUR
WHERE r.status = 'active' AND r.planned_visit_at IS NOT NULL
ORDER BY r.id, abs(delay_micros), o.order_time, o.id
