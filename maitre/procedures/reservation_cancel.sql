-- The outcome of each cancellation call.
WITH booking AS (
    SELECT DISTINCT ON (reservation_number) * FROM reservation ORDER BY reservation_number, id
),
judged AS (
    SELECT c.cmd_seq, c.reservation_number,
        if(r.planned_visit_at IS NULL, NULL, r.id) AS reservation_id,
        CASE WHEN r.planned_visit_at IS NULL THEN 'RESERVATION_NOT_FOUND'
            WHEN c.cancelled_at + INTERVAL 24 HOUR > r.planned_visit_at THEN 'CANCEL_TOO_LATE'
            ELSE 'OK' END AS outcome
    FROM call_log c LEFT JOIN booking r ON r.reservation_number = c.reservation_number
    WHERE c.op = 'reservation_cancel'
)
SELECT cmd_seq, outcome, reservation_id,
    outcome = 'OK'
        AND cmd_seq = max(cmd_seq) OVER (PARTITION BY reservation_number, outcome) AS is_final
FROM judged
