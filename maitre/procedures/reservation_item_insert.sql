-- The outcome of each pre-order call, and the row that it stores.
WITH booking AS (
    SELECT DISTINCT ON (reservation_number) * FROM reservation ORDER BY reservation_number, id
),
dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
judged AS (
    SELECT c.cmd_seq, r.id AS reservation_id, d.id AS menu_id, c.quantity, c.serve_time,
        CASE WHEN r.id IS NULL THEN 'RESERVATION_NOT_FOUND'
            WHEN d.id IS NULL THEN 'DISH_NOT_FOUND'
            WHEN c.quantity < 1 THEN 'QUANTITY_BELOW_ONE'
            WHEN c.serve_time < epoch_us(r.planned_visit_at::TIME) THEN 'SERVE_BEFORE_VISIT'
            ELSE 'OK' END AS outcome
    FROM call_log c
    LEFT JOIN booking r ON r.reservation_number = c.reservation_number
    LEFT JOIN dish d ON d.name = c.menu_name
    WHERE c.op = 'reservation_item_insert'
)
SELECT cmd_seq, outcome,
    if(outcome = 'OK', reservation_id, NULL) AS reservation_id,
    if(outcome = 'OK', menu_id, NULL) AS menu_id,
    if(outcome = 'OK', quantity, NULL) AS quantity,
    if(outcome = 'OK', serve_time, NULL) AS serve_time
FROM judged
