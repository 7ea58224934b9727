-- The outcome of each line that opens an order, and the order that it opens.
WITH client AS (SELECT DISTINCT ON (client_code) * FROM restaurant_client ORDER BY client_code, id),
lines AS (
    SELECT f.line_id, f.order_number, c.id AS client_id, w.id AS waiter_id,
        CASE WHEN c.id IS NULL OR w.id IS NULL THEN 'NO_MATCH'
            WHEN w.namesakes > 1 THEN 'AMBIGUOUS' ELSE 'OK' END AS if_new
    FROM load_feed f
    LEFT JOIN client c ON c.client_code = f.client_code
    LEFT JOIN (SELECT full_name, min(id) AS id, count(*) AS namesakes FROM waiter GROUP BY ALL) w
        ON w.full_name = f.waiter_name
    WHERE f.kind = 'open_order'
),
judged AS (
    SELECT *,
        CASE WHEN order_number IS NULL OR length(rtrim(order_number, ' ')) > 20 THEN 'REJECTED'
            WHEN EXISTS (SELECT 1 FROM restaurant_order o WHERE o.order_number = l.order_number)
                OR line_id > min(line_id) FILTER (if_new = 'OK') OVER (PARTITION BY order_number)
                THEN 'EXISTS'
            ELSE if_new END AS outcome
    FROM lines l
)
SELECT line_id, outcome,
    if(outcome = 'OK', client_id, NULL) AS client_id,
    if(outcome = 'OK', waiter_id, NULL) AS waiter_id,
    if(outcome = 'OK', TIMESTAMP '2025-04-01', NULL) AS order_time,
    if(outcome = 'OK', 0, NULL)::DECIMAL(10, 2) AS total_price
FROM judged
