-- The outcome and order total after each added line, stepping through each order's calls.
WITH RECURSIVE numbered AS (
    SELECT DISTINCT ON (order_number) * FROM restaurant_order ORDER BY order_number, id
),
dish AS (SELECT DISTINCT ON (name) * FROM menu ORDER BY name, id),
checked AS (
    SELECT c.cmd_seq, o.id AS order_id, coalesce(c.quantity * d.price::DECIMAL(28, 2), 0) AS amount,
        CASE WHEN o.id IS NULL THEN 'ORDER_NOT_FOUND'
            WHEN d.id IS NULL THEN 'DISH_NOT_FOUND'
            WHEN c.quantity < 1 THEN 'QUANTITY_BELOW_ONE' END AS refusal
    FROM call_log c
    LEFT JOIN numbered o ON o.order_number = c.order_number
    LEFT JOIN dish d ON d.name = c.menu_name
    WHERE c.op = 'order_add_item_recalc'
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cmd_seq) AS turn
    FROM checked WHERE refusal IS NULL
),
steps (order_id, turn, cmd_seq, fits, total) AS (
    SELECT q.order_id, 0::BIGINT, NULL::BIGINT, false,
        coalesce(sum(i.quantity * i.item_price::DECIMAL(28, 2)), 0)::DECIMAL(38, 2)
    FROM queue q LEFT JOIN order_items i ON i.order_id = q.order_id
    WHERE q.turn = 1 GROUP BY q.order_id
    UNION ALL
    SELECT q.order_id, q.turn, q.cmd_seq, abs(s.total + q.amount) <= 99999999.99,
        if(abs(s.total + q.amount) <= 99999999.99, s.total + q.amount, s.total)
    FROM steps s JOIN queue q ON q.order_id = s.order_id AND q.turn = s.turn + 1
)
SELECT c.cmd_seq, coalesce(c.refusal, if(s.fits, 'OK', 'ERR_TOTAL_OVERFLOW')) AS outcome,
    if(s.fits, s.total, NULL)::DECIMAL(10, 2) AS total_price
FROM checked c LEFT JOIN steps s ON s.cmd_seq = c.cmd_seq
