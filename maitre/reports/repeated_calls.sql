-- Calls sent within two minutes of the previous call with the same arguments.
WITH calls AS (
    SELECT cmd_seq, op, sent_at,
        CASE op
            WHEN 'reservation_insert_auto' THEN [created_at::VARCHAR, table_number, client_code,
                planned_visit_at::VARCHAR, guests_count::VARCHAR]
            WHEN 'order_add_item_recalc' THEN [order_number, menu_name, quantity::VARCHAR]
            WHEN 'reservation_item_insert'
                THEN [reservation_number, menu_name, quantity::VARCHAR, serve_time::VARCHAR]
        END AS arguments
    FROM call_log
)
SELECT cmd_seq, op, lag(cmd_seq) OVER alike AS previous_seq,
    epoch_us(sent_at) - epoch_us(lag(sent_at) OVER alike) AS gap_micros
FROM calls WHERE arguments IS NOT NULL
WINDOW alike AS (PARTITION BY op, arguments ORDER BY cmd_seq)
QUALIFY abs(gap_micros) <= 120000000
